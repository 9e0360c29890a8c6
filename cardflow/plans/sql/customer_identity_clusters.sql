, edges AS (
  SELECT DISTINCT SSN, CREDIT_CARD_NO AS CARD FROM cc WHERE SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL
  UNION
  SELECT DISTINCT CUST_SSN, CUST_CC_NO FROM ct WHERE CUST_SSN IS NOT NULL AND CUST_CC_NO IS NOT NULL),
nodes AS (SELECT SSN FROM cc WHERE SSN IS NOT NULL UNION SELECT CUST_SSN FROM ct WHERE CUST_SSN IS NOT NULL),
links AS (SELECT DISTINCT a.SSN AS s1, b.SSN AS s2 FROM edges a JOIN edges b ON a.CARD = b.CARD),
reach(s, t) AS (
  SELECT SSN, SSN FROM nodes
  UNION
  SELECT r.s, l.s2 FROM reach r JOIN links l ON l.s1 = r.t),
label AS (SELECT s AS SSN, min(t) AS CLUSTER_ID FROM reach GROUP BY s),
sizes AS (SELECT CLUSTER_ID, count(*) AS CLUSTER_SIZE FROM label GROUP BY CLUSTER_ID),
cards AS (SELECT l.CLUSTER_ID, count(DISTINCT e.CARD) AS CARDS FROM edges e JOIN label l ON l.SSN = e.SSN
          GROUP BY l.CLUSTER_ID)
SELECT l.SSN, l.CLUSTER_ID, s.CLUSTER_SIZE, COALESCE(c.CARDS, 0) AS CARDS
FROM label l JOIN sizes s ON s.CLUSTER_ID = l.CLUSTER_ID LEFT JOIN cards c ON c.CLUSTER_ID = l.CLUSTER_ID
