"""Streaming state that holds the current version of every transaction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow import schemas
from cardflow.operators.upserts import TRANSACTION_ORDER

#: Transaction ids that share one state value: 2 to this power. Ids rise with arrival, so a batch touches few values.
BLOCK_BITS = 12
ID = "TRANSACTION_ID"
#: pandas holds NaN and null alike, so this column tells a value that is NaN, greater than all numbers, from none.
NOT_A_NUMBER = "VALUE_IS_NAN"
#: What decides between versions of a transaction, greatest first.
ORDER = [*TRANSACTION_ORDER, *[f.name for f in schemas.CLEAN_TRANSACTION if f.name not in (ID, *TRANSACTION_ORDER)]]
ORDER.insert(ORDER.index("TRANSACTION_VALUE"), NOT_A_NUMBER)


def _packed(versions: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(versions, preserve_index=False, nthreads=1), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(stored: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(stored).read_all().to_pandas(use_threads=False)


def _latest(versions: pd.DataFrame) -> pd.DataFrame:
    """The greatest version of every id, null lowest; of equal ones the first. Only ids that repeat are compared."""
    repeated = versions[ID].duplicated(keep=False)
    if not repeated.any():
        return versions
    best, beaten = {}, []
    again = versions.loc[repeated, [ID, *ORDER]]
    for at, number, *version in zip(again.index, *[again[c].tolist() for c in again]):
        rank = [(False, None) if v is None or v != v else (True, v) for v in version]
        if number not in best or rank > best[number][0]:
            beaten += [best[number][1]] if number in best else []
            best[number] = rank, at
        else:
            beaten.append(at)
    return versions.drop(index=beaten)


def _changes(batch: pd.DataFrame, state: GroupState) -> Iterator[tuple[int, pd.DataFrame]]:
    """For a block of ids, the versions that a batch makes current, with 1, and those they replace, with -1."""
    landed = _latest(batch)
    if not state.exists:
        state.update((_packed(landed),))
        yield 1, landed
        return
    stored = _unpacked(state.get[0])
    current = _latest(pd.concat([stored, landed], ignore_index=True))
    added = current[current.index >= len(stored)]
    if len(added):
        state.update((_packed(current),))
        yield 1, added
        yield -1, stored[stored[ID].isin(added[ID])]


def version_changes(tx: DataFrame, columns: list[str]) -> DataFrame:
    """A stream of clean transactions as the changes it makes to the current ones.

    Returns ``columns`` of the versions that become current, with SIGN 1, and
    of those they replace, with SIGN -1. A value that is NaN comes back as null.
    """
    def signed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Batch by batch, so that an id with very many versions needs little memory.
        landed = reduce(lambda best, more: _latest(pd.concat([best, more], ignore_index=True)), batches)
        for sign, versions in _changes(landed[[ID, *ORDER]], state):
            yield versions[columns].assign(SIGN=sign)

    keyed = tx.where(F.col(ID).isNotNull()).withColumns({
        "RECEIVED_AT": F.unix_micros("RECEIVED_AT"), NOT_A_NUMBER: F.isnan("TRANSACTION_VALUE"), "_block": F.shiftright(ID, BLOCK_BITS)})
    returned = ", ".join([f"{c} {keyed.schema[c].dataType.simpleString()}" for c in columns] + ["SIGN int"])
    return keyed.groupBy("_block").applyInPandasWithState(signed, returned, "versions binary", "append", GroupStateTimeout.NoTimeout)
