"""Placing pieces onto an output chunk grid."""

import pyarrow as pa

from tessera.operators import assemble


def test_chunks_in_one_task_are_filled_one_after_the_other():
    rows = []
    for tx in range(5):
        part = {"image_id": "a", "level": 0, "t": 0, "c": 0, "z": 0, "ty": 0, "tx": tx, "y0": 0, "x0": 2 * tx, "h": 1, "w": 2, "ry": 0, "rh": 1, "rw": 1, "div": 2}
        rows += [part | {"rx": 0, "vals": [4 * tx], "sid": 1}, part | {"rx": 0, "vals": [4 * tx], "sid": 1},  # a copy counts once
                 part | {"rx": 0, "rh": 0, "rw": 0, "vals": None, "sid": None}, part | {"rx": 1, "vals": [7], "sid": 2}]
    schema = pa.schema([(n, pa.string() if n == "image_id" else pa.list_(pa.int64()) if n == "vals" else pa.int64()) for n in rows[0]])
    # Batches end within chunks.
    batches = pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=3)
    found = [r for b in assemble._assemble(batches) for r in b.to_pylist()]
    assert [(r["tx"], r["px"]) for r in found] == [(tx, [2 * tx, 3]) for tx in range(5)]
