"""Copies of chunks go without moving the pixels of all other chunks."""

import numpy as np
import pytest

from tessera.operators.chunks import distinct_chunks
from tessera.schema import KEY

from helpers import assemble, tile_rows, tiles_df


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [100_000, 1, 0])
def test_one_row_of_each_key_stays(spark, tmp_path, most):
    plane = np.random.default_rng(2).integers(0, 900, (20, 30))
    rows = tile_rows("s", plane, 8, 8, copy=[(0, 1), (2, 3)], null=[(2, 3), (1, 1)]) + [tile_rows("s", plane, 8, 8)[1]]
    tiles_df(spark, rows).write.parquet(f"{tmp_path}/tiles")
    out = distinct_chunks(spark.read.parquet(f"{tmp_path}/tiles"), most)
    whole, kept = assemble(out, "s", plane.shape)
    assert len(kept) == 12 == out.select(*KEY).distinct().count()
    hidden = plane.copy()
    hidden[8:16, 8:16] = hidden[16:, 24:] = 0
    assert (whole == hidden).all()


def test_chunks_without_copies_are_not_shuffled(spark, tmp_path):
    rows = tile_rows("s", np.ones((20, 30), int), 8, 8)
    tiles_df(spark, rows).write.parquet(f"{tmp_path}/single")
    assert "Exchange" not in plan(distinct_chunks(spark.read.parquet(f"{tmp_path}/single")))
    tiles_df(spark, rows + rows[:1]).write.parquet(f"{tmp_path}/copied")
    single, copied = plan(distinct_chunks(spark.read.parquet(f"{tmp_path}/copied"))).split("LeftAnti")
    # The branch of single chunks is only joined with the broadcast keys; copies alone are dealt by key.
    assert "hashpartitioning" not in single and copied.count("hashpartitioning") == 1 and "LeftSemi" in copied
