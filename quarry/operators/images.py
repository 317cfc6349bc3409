"""Image operators: catalog, sizes, request checks, model input tensors and classification.

Header checks are built-in expressions.  Decoding, resizing and inference run
in iterator Arrow UDFs: Arrow batches of rows reach each Python worker, which
loads the model once per task and runs it on slices of ``batch_size`` images,
so decoding, preprocessing and scoring happen in one pass without ever
materialising the 224x224x3 tensors between stages.

Model interface: a *model loader* is a picklable callable returning
``(predict, labels)``, where ``predict`` maps a float32 array of shape
(N, 3, 224, 224) to scores of shape (N, len(labels)).  Any network can be
plugged in this way; :func:`fit_centroid_model` builds one from labelled
images with a Spark aggregation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.images import has_image_extension, image_size, is_readable
from quarry.functions.paths import label_after
from quarry.session import fresh_work_dir

PHOTO_ROOT = "/data/photos/"
RESIZE = 256
CROP = 224
# Per-channel normalisation of model inputs (RGB mean and standard deviation).
MEAN = (0.485, 0.456, 0.406)
STD = (0.229, 0.224, 0.225)
BATCH_SIZE = 64
#: Model inputs of 0.6 MB each that leave a task together.
TENSOR_ROWS = 16

_HEADER = re.compile(rb"P([56])\s+([0-9]+)\s+([0-9]+)\s+([0-9]+)\s")


# ---- per-image helpers (run inside tasks) ---------------------------------


def decode_pnm(data: bytes) -> np.ndarray:
    """An 8-bit binary PPM / PGM image as an (H, W, 3) uint8 array; grey is copied to 3 channels."""
    match = _HEADER.match(data or b"")
    if not match:
        raise ValueError("not a binary PPM or PGM image")
    kind, width, height, max_value = match.group(1), int(match.group(2)), int(match.group(3)), int(match.group(4))
    if max_value > 255:
        raise ValueError("16-bit images are not supported")
    channels = 3 if kind == b"6" else 1
    need = width * height * channels
    pixels = np.frombuffer(data, dtype=np.uint8, count=need, offset=match.end()) if len(data) - match.end() >= need else None
    if pixels is None or width == 0 or height == 0:
        raise ValueError("truncated image")
    image = pixels.reshape(height, width, channels)
    return np.repeat(image, 3, axis=2) if channels == 1 else image


def decode_image(data: bytes) -> np.ndarray:
    """Pixels of a binary PPM / PGM image, or of any format Pillow reads when it is installed."""
    try:
        return decode_pnm(data)
    except ValueError:
        pass
    try:
        from PIL import Image
    except ImportError as exc:
        raise ValueError("not a binary PPM or PGM image (install Pillow for other formats)") from exc
    import io

    try:
        with Image.open(io.BytesIO(data)) as img:
            return np.asarray(img.convert("RGB"))
    except Exception as exc:
        raise ValueError(f"undecodable image: {exc}") from exc


def _resize_axis(image: np.ndarray, size: int, axis: int) -> np.ndarray:
    n = image.shape[axis]
    if n == size:
        return image
    pos = np.clip((np.arange(size) + 0.5) * (n / size) - 0.5, 0, n - 1)
    lo = np.floor(pos).astype(np.int64)
    hi = np.minimum(lo + 1, n - 1)
    w = (pos - lo).astype(np.float32)
    a, b = np.take(image, lo, axis=axis), np.take(image, hi, axis=axis)
    shape = [1] * image.ndim
    shape[axis] = size
    w = w.reshape(shape)
    return a * (1 - w) + b * w


def resize_shorter(image: np.ndarray, size: int = RESIZE) -> np.ndarray:
    """Bilinear resize so the shorter side is ``size``; the longer keeps the aspect ratio."""
    h, w = image.shape[:2]
    if h <= w:
        new_h, new_w = size, int(size * w / h)
    else:
        new_h, new_w = int(size * h / w), size
    out = image.astype(np.float32)
    return _resize_axis(_resize_axis(out, new_h, 0), new_w, 1)


def center_crop(image: np.ndarray, size: int = CROP) -> np.ndarray:
    h, w = image.shape[:2]
    top, left = int(round((h - size) / 2.0)), int(round((w - size) / 2.0))
    return image[top : top + size, left : left + size]


def to_model_input(image: np.ndarray) -> np.ndarray:
    """(H, W, 3) pixels to a normalised (3, CROP, CROP) float32 tensor."""
    cropped = center_crop(resize_shorter(image)) / 255.0
    normalised = (cropped - np.array(MEAN, dtype=np.float32)) / np.array(STD, dtype=np.float32)
    return np.ascontiguousarray(normalised.transpose(2, 0, 1), dtype=np.float32)


def pooled_features(tensor: np.ndarray, grid: int = 8) -> np.ndarray:
    """Channel means over a grid x grid partition of a (3, CROP, CROP) tensor."""
    c, h, w = tensor.shape
    return tensor.reshape(c, grid, h // grid, grid, w // grid).mean(axis=(2, 4)).reshape(-1)


# ---- table operators -------------------------------------------------------


def catalog(files: DataFrame, root: str = PHOTO_ROOT, keep_content: bool = False) -> DataFrame:
    """Image files (.ppm / .pgm, not hidden) with folder label and header size."""
    width, height = image_size("content")
    images = files.where(has_image_extension("path"))
    cols = [
        "path", "modificationTime", label_after("path", root).alias("label"),
        width.alias("width"), height.alias("height"), "length",
    ]
    return images.select(*cols, *(["content"] if keep_content else []))


def dimensions(files: DataFrame) -> DataFrame:
    """Width and height of every stored object from its header (NULL when it has none)."""
    width, height = image_size("content")
    return files.select("path", width.alias("width"), height.alias("height"))


def size_by_label(files: DataFrame, root: str = PHOTO_ROOT) -> DataFrame:
    """Per folder label: files, readable images and their mean width and height."""
    width, height = image_size("content")
    readable = is_readable("content")
    return (
        files.select(label_after("path", root).alias("label"), readable.alias("readable"), width.alias("w"), height.alias("h"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if("readable").alias("n_readable"),
            F.avg(F.when(F.col("readable"), F.col("w"))).alias("avg_width"),
            F.avg(F.when(F.col("readable"), F.col("h"))).alias("avg_height"),
        )
    )


def request_errors(messages: DataFrame, files: DataFrame) -> DataFrame:
    """For each path message: NULL error when the image can be classified, else 'missing' or 'undecodable'.

    Only the requested objects are read from the store (their paths filter
    its scan), and the readability flag is computed next to the stored
    bytes, so only (path, flag) pairs take part in the join.
    """
    from quarry.operators.files import restrict_to_keys

    requests = messages.select("partition", "offset", F.col("value").cast("string").alias("path"))
    wanted = restrict_to_keys(files.select("path", "content"), requests)
    stored = wanted.select(F.col("path").alias("_path"), is_readable("content").alias("_readable"))
    joined = requests.join(stored, requests["path"] == stored["_path"], "left")
    return joined.select(
        "partition", "offset", "path",
        F.when(F.col("_path").isNull(), F.lit("missing"))
        .when(~F.col("_readable"), F.lit("undecodable"))
        .alias("error"),
    )


def _tensor(data: bytes | None) -> np.ndarray | None:
    try:
        return to_model_input(decode_image(bytes(data))).reshape(-1)
    except (ValueError, TypeError):
        return None


def _in_slices(contents: pa.Array, size: int = BATCH_SIZE) -> Iterator[list[bytes | None]]:
    """The images of an Arrow column, ``size`` at a time: only these are copied out of it."""
    for start in range(0, len(contents), size):
        yield contents.slice(start, size).to_pylist()


def model_inputs(images: DataFrame, content_col: str = "content") -> DataFrame:
    """``tensor``, the flattened 3x224x224 model input, in place of the image (NULL when not decodable).

    Rows leave each task ``TENSOR_ROWS`` at a time, so that few tensors are in memory together.
    """
    kept = [field for field in images.schema if field.name != content_col]

    def preprocess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, contents in enumerate(_in_slices(batch[content_col], TENSOR_ROWS)):
                tensors = [_tensor(data) for data in contents]
                ends = np.cumsum([0] + [0 if t is None else t.size for t in tensors])
                values = np.concatenate([np.empty(0, np.float32), *(t for t in tensors if t is not None)])
                missing = pa.array([t is None for t in tensors])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=missing)
                part = batch.slice(i * TENSOR_ROWS, TENSOR_ROWS)
                names = [field.name for field in kept]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in names), column], [*names, "tensor"])

    return images.mapInArrow(preprocess, T.StructType([*kept, T.StructField("tensor", T.ArrayType(T.FloatType()))]))


def image_features(images: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``features``: pooled channel means of the model input (NULL when not decodable)."""

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for contents in _in_slices(batch):
                tensors = (_tensor(data) for data in contents)
                out += [None if t is None else pooled_features(t.reshape(3, CROP, CROP)) for t in tensors]
            yield pa.array(out, pa.list_(pa.float32()))

    return images.withColumn("features", features(F.col(content_col)))


class CentroidModel:
    """Nearest-centroid classifier over pooled image features; picklable model loader."""

    def __init__(self, labels: list[str], centroids: np.ndarray):
        self.labels = list(labels)
        self.centroids = np.asarray(centroids, dtype=np.float32)

    def __call__(self) -> tuple[Callable[[np.ndarray], np.ndarray], list[str]]:
        centroids = self.centroids

        def predict(batch: np.ndarray) -> np.ndarray:
            feats = np.stack([pooled_features(t) for t in batch])
            return 0.0 - ((feats[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

        return predict, self.labels


class OnnxModel:
    """Model loader for a network stored as an ONNX file, e.g. an exported ImageNet classifier.

    The file is read on each executor (any file system pyarrow opens) and an
    ONNX Runtime session is created once per task.  The network takes the
    (N, 3, 224, 224) float32 batch as its first input and returns one score
    per label as its first output.
    """

    def __init__(self, path: str, labels: list[str]):
        self.path = path
        self.labels = list(labels)

    def __call__(self) -> tuple[Callable[[np.ndarray], np.ndarray], list[str]]:
        import onnxruntime

        from quarry.sources.files import _arrow_fs

        fs, local = _arrow_fs(self.path)
        with fs.open_input_stream(local) as handle:
            model_bytes = handle.read()
        session = onnxruntime.InferenceSession(model_bytes, providers=["CPUExecutionProvider"])
        input_name = session.get_inputs()[0].name

        def predict(batch: np.ndarray) -> np.ndarray:
            return session.run(None, {input_name: batch.astype(np.float32)})[0]

        return predict, self.labels


#: A network with more weights than this is not sent to the executors.
MOST_WEIGHTS = 50_000_000


class LayeredNetwork:
    """A small pretrained network read from a table of its units; picklable model loader.

    ``units`` has ``layer, unit, class_id, description, bias, weights``, a row per unit;
    repeated rows count once.  A unit's value is its bias plus the weighted sum of the
    values of the layer before, by unit number; an absent unit counts as 0.  All layers
    but the last lose negative values.  The first layer reads the channel means of
    7 x 7 cells of the model input, the units of the last one are the classes.
    """

    GRID = 7

    def __init__(self, units: DataFrame, most_weights: int = MOST_WEIGHTS):
        units = units.dropDuplicates(["layer", "unit"])
        size = units.agg(F.sum(F.size("weights"))).first()[0] or 0
        if not 0 < size <= most_weights:
            raise ValueError(f"a network of {size} weights; from 1 to {most_weights} are supported")
        layers: dict[int, list] = {}
        for row in units.orderBy("layer", "unit").collect():
            layers.setdefault(row.layer, []).append(row)
        matrices = []
        for number, rows in layers.items():
            # Hidden units stand at their own numbers, classes side by side.
            places = range(len(rows)) if number == max(layers) else [row.unit for row in rows]
            weights = np.zeros((max(places) + 1, max(len(row.weights) for row in rows)))
            bias = np.zeros(len(weights))
            for place, row in zip(places, rows, strict=True):
                weights[place, : len(row.weights)], bias[place] = row.weights, row.bias
            matrices.append((weights, bias))
        self.classes = [(row.class_id, row.description) for row in layers[max(layers)]]
        self.layers = units.sparkSession.sparkContext.broadcast(matrices)

    def __call__(self) -> tuple[Callable[[np.ndarray], np.ndarray], list[tuple[str, str]]]:
        layers = self.layers.value

        def predict(batch: np.ndarray) -> np.ndarray:
            values = np.stack([pooled_features(tensor, self.GRID) for tensor in batch]).astype(np.float64)
            for i, (weights, bias) in enumerate(layers):
                known = min(values.shape[1], weights.shape[1])
                values = values[:, :known] @ weights[:, :known].T + bias
                if i < len(layers) - 1:
                    values = np.maximum(values, 0.0)
            return values

        return predict, self.classes

    def __getstate__(self) -> dict:
        return {"layers": self.layers, "classes": self.classes}


def fit_centroid_model(images: DataFrame, label_col: str = "label") -> CentroidModel:
    """Mean pooled features per label, computed by a Spark aggregation.

    Only readable images with a non-empty label take part.  The model holds one
    centroid of 192 numbers per label, however many images a label has.
    """
    labels, centroids = _centroids(image_features(images.where(F.col(label_col) != "")), label_col)
    if not labels:
        raise ValueError("no readable labelled images to fit a model on")
    return CentroidModel(labels, centroids)


def _centroids(rows: DataFrame, label_col: str = "label") -> tuple[list[str], np.ndarray]:
    """The labels of rows with ``features``, in order, and the mean features of each."""
    per_label = rows.where(F.col("features").isNotNull()).select(label_col, F.posexplode("features").alias("pos", "v"))
    means = per_label.groupBy(label_col, "pos").agg(F.avg("v").alias("v"))
    centroids = means.groupBy(label_col).agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("c"))
    found = sorted(centroids.collect(), key=lambda r: r[label_col])
    return [r[label_col] for r in found], np.array([[p.v for p in r.c] for r in found])


CLASSIFY_SCHEMA = "index int, class string, desc string, score float, error string"
PREDICTION = pa.struct(
    [("index", pa.int32()), ("class", pa.string()), ("desc", pa.string()), ("score", pa.float32()), ("error", pa.string())]
)


def _scored(contents: list[bytes | None], predict, labels: list) -> list[tuple]:
    """(index, class, desc, score, error) of each of a few images, scored together.

    A label is a description, or a class id with its description.
    """
    rows, tensors, slots = [], [], []
    for i, data in enumerate(contents):
        try:
            tensors.append(to_model_input(decode_image(data or b"")))
            slots.append(i)
            rows.append(None)
        except (ValueError, TypeError) as exc:
            rows.append((None, None, None, None, str(exc)))
    if tensors:
        scores = np.asarray(predict(np.stack(tensors)))
        for i, own, best in zip(slots, scores, scores.argmax(axis=1), strict=True):
            label = labels[int(best)]
            class_id, description = label if isinstance(label, tuple) else (str(int(best)), label)
            rows[i] = (int(best), class_id, description, float(own[best]), None)
    return rows


def classify(
    images: DataFrame, model_loader, content_col: str = "content", batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``prediction``: struct(index, class, desc, score, error) of the top class per image.

    ``index`` is zero-based, ``class`` its id as text, ``desc`` its label and
    ``score`` the raw model output (the first of tied scores wins).  An image
    that cannot be decoded gets only ``error``.  The model is loaded once per
    task and runs on slices of ``batch_size`` images.
    """

    @F.arrow_udf(CLASSIFY_SCHEMA)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict, labels = model_loader()
        for batch in batches:
            rows = [row for contents in _in_slices(batch, batch_size) for row in _scored(contents, predict, labels)]
            yield pa.array([dict(zip(PREDICTION.names, row, strict=True)) for row in rows], PREDICTION)

    return images.withColumn("prediction", run(F.col(content_col)))


def prediction_json(prediction: F.Column) -> F.Column:
    """``{"index": i, "label": name}`` for a classified image, ``{"error": message}`` otherwise."""
    ok = F.to_json(F.struct(prediction["index"].alias("index"), prediction["desc"].alias("label")))
    failed = F.to_json(F.struct(prediction["error"].alias("error")))
    return F.when(prediction["error"].isNull(), ok).otherwise(failed)


def error_json(message: str) -> str:
    return json.dumps({"error": message})


def fold_of_path(folds: int, seed: int = 7) -> F.Column:
    """A fold 0..folds-1 from a hash of the image path (stable across runs)."""
    return F.pmod(F.xxhash64(F.col("path"), F.lit(seed)), F.lit(folds)).cast("int")


def label_accuracy(images: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Cross-validated accuracy of the centroid classifier per folder label.

    Labelled images are split into ``folds`` by a hash of their path; each
    fold is classified by centroids fitted on the other folds, so every
    labelled image is scored exactly once by a model that never saw it.  Images
    are decoded once; their features are kept in the shared work folder.  One
    row per label: label, n_images, n_readable, n_correct, accuracy (over
    readable images).  If no other fold has a readable image, a guess is wrong.
    """
    spark, path = images.sparkSession, f"{fresh_work_dir(images.sparkSession, 'image-features')}/table"
    labelled = image_features(images.where(F.col("label") != "")).select("label", fold_of_path(folds, seed).alias("fold"), "features")
    labelled.write.parquet(path)
    labelled = spark.read.schema(labelled.schema).parquet(path)
    models = [_centroids(labelled.where(F.col("fold") != k)) for k in range(folds)]

    @F.pandas_udf("string")
    def nearest(fold: pd.Series, features: pd.Series) -> pd.Series:
        out = []
        for k, own in zip(fold, features, strict=True):
            labels, centroids = models[k]
            known = own is not None and len(labels) > 0
            out.append(labels[int(((centroids - np.asarray(own)) ** 2).sum(axis=1).argmin())] if known else None)
        return pd.Series(out, dtype=object)

    return labelled.withColumn("guess", nearest("fold", "features")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count("features").alias("n_readable"),
        F.count_if(F.col("guess") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.when(F.col("n_readable") > 0, F.col("n_correct") / F.col("n_readable")))
