import json
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import images as ops
from quarry.plans import images as q
from tests.compare import assert_same

CASES = [
    (q.image_dimensions, q.IMAGE_DIMENSIONS_SQL),
    (q.image_catalog, q.IMAGE_CATALOG_SQL),
    (q.image_size_by_label, q.IMAGE_SIZE_BY_LABEL_SQL),
    (q.image_request_errors, q.IMAGE_REQUEST_ERRORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    assert_same(query(spark, root), sql, root)


def _ppm(w, h, color=(10, 20, 30)):
    return b"P6\n%d %d\n255\n" % (w, h) + bytes(color) * (w * h)


def test_decode_and_preprocess_geometry():
    img = ops.decode_pnm(_ppm(300, 200))
    assert img.shape == (200, 300, 3)
    grey = ops.decode_pnm(b"P5 4 3 255 " + bytes(range(12)))
    assert grey.shape == (3, 4, 3) and (grey[..., 0] == grey[..., 2]).all()
    tensor = ops.to_model_input(img)
    assert tensor.shape == (3, 224, 224)
    want = (np.array([10, 20, 30]) / 255.0 - np.array(ops.MEAN)) / np.array(ops.STD)
    assert np.allclose(tensor[:, 100, 100], want, atol=1e-5)
    small = ops.to_model_input(ops.decode_pnm(_ppm(5, 9)))
    assert small.shape == (3, 224, 224)
    for bad in [b"", b"hello", _ppm(10, 10)[:-5], b"P6 2 2 65535 " + b"\x00" * 24]:
        with pytest.raises(ValueError):
            ops.decode_pnm(bad)


def test_resize_is_bilinear_on_a_ramp():
    ramp = np.tile(np.arange(4, dtype=np.float32)[None, :, None], (2, 1, 3))
    out = ops._resize_axis(ramp, 8, 1)[0, :, 0]
    assert np.allclose(out, [0, 0.25, 0.75, 1.25, 1.75, 2.25, 2.75, 3])


def test_only_a_few_images_are_copied_out_of_a_large_batch():
    contents = pa.array([bytes(1_000_000)] * 100 + [None])
    tracemalloc.start()
    sizes = [len(part) for part in ops._in_slices(contents, 4)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [4] * 25 + [1] and peak < 10_000_000


def test_classify_learns_solid_colours(spark):
    # Solid-colour test images, made up for the test: the folder names their colour.
    colours = {"red": (250, 10, 10), "green": (10, 250, 10), "blue": (10, 10, 250)}
    rows = []
    for i in range(12):
        name = list(colours)[i % 3]
        w, h = 20 + i, 30 - i
        rows.append((f"/data/photos/{name}/{i}.ppm", _ppm(w, h, colours[name])))
    rows.append(("/data/photos/red/broken.ppm", b"P6 10 10 255\n" + b"\x00" * 7))
    files = spark.createDataFrame(rows, "path string, content binary").selectExpr(
        "path", "current_timestamp() as modificationTime", "length(content) as length", "content"
    )
    images = ops.catalog(files, keep_content=True)
    model = ops.fit_centroid_model(images)
    got = {r.path: r.prediction for r in ops.classify(images, model, batch_size=4).collect()}
    for path, p in got.items():
        if "broken" in path:
            assert p.error and p["index"] is None
        else:
            assert p.desc == path.split("/")[3] and p.error is None
    scored = ops.classify(images, model)
    as_json = {r.path: json.loads(r.j) for r in scored.select("path", ops.prediction_json(F.col("prediction")).alias("j")).collect()}
    assert set(as_json["/data/photos/red/broken.ppm"]) == {"error"}
    assert as_json["/data/photos/blue/2.ppm"] == {"index": 0, "label": "blue"}


def test_stream_classify_matches_request_errors(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r.partition, r.offset): json.loads(r.prediction) for r in q.stream_image_classify(spark, root).collect()}
    errors = {(r.partition, r.offset): r.error for r in q.image_request_errors(spark, root).collect()}
    assert got.keys() == errors.keys()
    for key, err in errors.items():
        if err is None:
            assert "index" in got[key] and "label" in got[key]
        else:
            assert "error" in got[key]
            if err == "missing":
                assert got[key]["error"] == "missing"


def test_label_accuracy_on_solid_colours(spark):
    # Solid-colour test images, made up for the test: the folder names their colour.
    colours = {"red": (250, 10, 10), "green": (10, 250, 10), "blue": (10, 10, 250)}
    rows = [(f"/data/photos/{name}/{i}.ppm", _ppm(12 + i % 5, 9 + i % 3, rgb)) for i in range(60)
            for name, rgb in [list(colours.items())[i % 3]]]
    files = spark.createDataFrame(rows, "path string, content binary").selectExpr(
        "path", "current_timestamp() as modificationTime", "length(content) as length", "content"
    )
    got = ops.label_accuracy(ops.catalog(files, keep_content=True)).collect()
    assert sum(r.n_images for r in got) == 60
    assert all(r.accuracy == 1.0 for r in got)


def test_label_accuracy_query(spark, data_dir):
    rows = q.image_label_accuracy(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(0.0 <= (r.accuracy or 0.0) <= 1.0 and r.n_correct <= r.n_readable <= r.n_images for r in rows)


def test_stream_predictions_equal_batch_predictions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    batch = {r.path: json.loads(r.prediction) for r in q.image_classify_or_error(spark, root).collect()}
    streamed = q.stream_image_classify(spark, root).collect()
    checked = 0
    for r in streamed:
        got = json.loads(r.prediction)
        if r.path in batch and "error" not in got:
            assert got == batch[r.path]
            checked += 1
    assert checked > 0


def test_onnx_network_classifies(spark, tmp_path):
    from tests.onnx_graph import channel_mean_model

    (tmp_path / "net.onnx").write_bytes(channel_mean_model())
    # Solid-colour test images, made up for the test.
    rows = [("/data/photos/x/r.ppm", _ppm(30, 20, (240, 5, 5))), ("/data/photos/x/g.ppm", _ppm(20, 30, (5, 240, 5))),
            ("/data/photos/x/b.ppm", _ppm(25, 25, (5, 5, 240))), ("/data/photos/x/bad.ppm", b"P6 4 4 255\n")]
    images = spark.createDataFrame(rows, "path string, content binary")
    model = ops.OnnxModel(str(tmp_path / "net.onnx"), ["red", "green", "blue"])
    got = {r.path: (r.prediction.desc, r.prediction.error) for r in ops.classify(images, model, batch_size=2).collect()}
    assert got["/data/photos/x/r.ppm"] == ("red", None)
    assert got["/data/photos/x/g.ppm"] == ("green", None)
    assert got["/data/photos/x/b.ppm"] == ("blue", None)
    assert got["/data/photos/x/bad.ppm"][1] is not None


def test_read_photo_root(spark, tmp_path):
    # Image files made up for the test.
    (tmp_path / "aster").mkdir()
    (tmp_path / "aster" / "a.ppm").write_bytes(_ppm(4, 3))
    (tmp_path / "aster" / "B.PGM").write_bytes(b"P5 2 2 255\n" + bytes(4))
    (tmp_path / "aster" / "note.txt").write_bytes(b"not an image")
    (tmp_path / "loose.ppm").write_bytes(_ppm(2, 2))
    (tmp_path / "aster" / "empty.ppm").write_bytes(b"")
    files = q.read_photo_root(spark, str(tmp_path))
    got = sorted((r.path, r.label, r.width, r.height) for r in ops.catalog(files).collect())
    assert got == [("/data/photos/aster/B.PGM", "aster", 2, 2), ("/data/photos/aster/a.ppm", "aster", 4, 3),
                   ("/data/photos/aster/empty.ppm", "aster", None, None), ("/data/photos/loose.ppm", "", 2, 2)]
    times = {r.path: r.modificationTime.timestamp() for r in files.collect()}
    assert max(times.values()) - min(times.values()) < 60


def test_model_inputs_hold_each_image_s_tensor(spark):
    # Solid-colour test images, made up for the test.
    contents = {i: _ppm(5 + i % 7, 4 + i % 5, (i, 2 * i, 9)) for i in range(70)} | {70: b"P6 4 4 255\n", 71: None}
    images = spark.createDataFrame(list(contents.items()), "id int, content binary").coalesce(1)
    found = ops.model_inputs(images)
    assert found.columns == ["id", "tensor"]
    for row in found.where("id % 10 < 2").collect():
        if row.id >= 70:
            assert row.tensor is None
        else:
            assert np.allclose(row.tensor, ops.to_model_input(ops.decode_pnm(contents[row.id])).reshape(-1))
