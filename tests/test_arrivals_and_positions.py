"""Files announced once each, topics read from a position, and photos classified by a given network."""

import os

import numpy as np
import pytest

from quarry.cli import main
from quarry.operators import images
from quarry.plans import images as image_plans
from quarry.sources.tables import read_table


def _put(folder, *names):
    for name in names:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * (len(name) % 3))


def _by_hand(path, network, content):
    """The network's class values from the definition, cell by cell."""
    tensor = images.to_model_input(images.decode_image(content))
    values = [tensor[c, 32 * r : 32 * r + 32, 32 * k : 32 * k + 32].mean() for c in range(3) for r in range(7) for k in range(7)]
    for layer in (1, 2):
        units = {r.unit: r.bias + sum(w * values[i] for i, w in enumerate(r.weights)) for r in network if r.layer == layer}
        values = [max(units.get(i, 0.0), 0.0) for i in range(max(units) + 1)] if layer == 1 else units
    return values


def test_network_classes(spark, sf001, tmp_path):
    network = read_table(spark, sf001, "image_network").collect()
    classes = {r.class_id: r for r in network if r.layer == 2}
    contents = {r.path: bytes(r.content) for r in read_table(spark, sf001, "image_files").collect()}
    found = image_plans.image_network_classify(spark, sf001).collect()
    assert len(found) == image_plans.image_catalog(spark, sf001).count()
    scored = [r for r in found if r.class_id is not None]
    assert scored and all(r.description is None and r.score is None for r in found if r.class_id is None)
    for row in scored:
        values = _by_hand(row.path, network, contents[row.path])
        best = classes[row.class_id]
        assert values[best.unit] == pytest.approx(max(values.values()), rel=1e-3) == pytest.approx(row.score, rel=1e-3)
        assert row.description == best.description
    errors = {r.path for r in image_plans.image_batch_classify(spark, sf001).collect() if r.error}
    assert {r.path for r in found if r.class_id is None} == errors


def test_network_with_absent_units_and_ties(spark):
    # A made-up network: hidden unit 1 is absent, both classes tie.
    rows = [(1, 0, "", "", 1.0, [0.0] * 147), (1, 2, "", "", 3.0, [0.0] * 147), (1, 2, "", "", 3.0, [0.0] * 147),
            (2, 5, "b", "B", 0.0, [1.0, 100.0, 1.0]), (2, 3, "a", "A", 4.0, [0.0])]
    predict, classes = images.LayeredNetwork(spark.createDataFrame(rows, "layer int, unit int, class_id string, description string, bias double, weights array<double>"))()
    scores = predict(np.zeros((2, 3, 224, 224), np.float32))
    assert scores.tolist() == [[4.0, 4.0]] * 2 and classes[scores[0].argmax()] == ("a", "A")
    with pytest.raises(ValueError, match="0 weights"):
        images.LayeredNetwork(read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "image_network").limit(0))


def test_photo_job_takes_a_network(spark, sf001, tmp_path):
    _put(tmp_path / "photos", "aster/broken.ppm")
    (tmp_path / "photos" / "aster" / "red.ppm").write_bytes(b"P6 4 4 255\n" + bytes([200, 10, 10]) * 16)
    main(["classify-photos", "--input", str(tmp_path / "photos"), "--output", str(tmp_path / "out"), "--network", f"{sf001}/image_network.parquet"])
    found = {r.path: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found["/data/photos/aster/broken.ppm"].error and found["/data/photos/aster/red.ppm"]["class"]
