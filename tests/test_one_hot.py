"""Indicator arrays are built where the rows lie."""

from tasador.operators import encoders as E
from tasador.session import checkpointed


def test_indicator_arrays_are_not_shuffled(spark):
    rows = checkpointed(spark.createDataFrame(
        [(1, "red", "s"), (2, "green", None), (3, None, "m")], "id long, c string, d string"))
    found = E.fit_onehot_encoder(rows, ["c", "d"]).transform(rows)
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
    assert {r.id: (r.c_oh, r.d_oh) for r in found.collect()} == {
        1: ([0, 1, 0], [0, 1, 0]), 2: ([1, 0, 0], [0, 0, 1]), 3: ([0, 0, 1], [1, 0, 0])}
