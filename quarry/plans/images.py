"""Image queries: the labelled catalog, sizes, request checks, tensors and classification.

``image_files`` is a whole-file listing of the photo store (path,
modificationTime, length, content); an image's label is the folder right under
``/data/photos/``.  Classification uses a nearest-centroid model fitted on the
store's own labelled images (see :mod:`quarry.operators.images` for plugging
in another network).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import images as ops
from quarry.operators.files import restrict_to_keys
from quarry.session import fresh_work_dir
from quarry.sources.tables import read_table, stream_table
from quarry.streaming.runner import StreamPaths, drain, read_batches, start_batches

IMAGE_TOPIC = "image-paths"
PHOTO_PREFIX_DEFAULT = "/data/photos"

# Content as text with its whitespace bytes restored (DuckDB renders other
# non-printable bytes, and the backslash, as \xHH escapes).
def _restore_whitespace(text: str) -> str:
    for code in ("09", "0A", "0B", "0C", "0D"):
        text = f"replace({text}, '\\x{code}', chr({int(code, 16)}))"
    return text


_WHITESPACE_BYTES = _restore_whitespace("CAST(content AS VARCHAR)")

# Header fields of binary PPM / PGM content, and the readability rule, in SQL.
_HEADER_SQL = f"""
h AS (
  SELECT *, regexp_extract(s, '^P([56])\\s+([0-9]+)\\s+([0-9]+)\\s+([0-9]+)', 0) AS size_text,
         regexp_extract(s, '^P([56])\\s+([0-9]+)\\s+([0-9]+)\\s+([0-9]+)\\s', 0) AS header_text
  FROM (SELECT *, {_WHITESPACE_BYTES} AS s FROM image_files)),
p AS (
  SELECT *,
         CASE WHEN size_text <> '' THEN TRY_CAST(regexp_extract(size_text, '^P[56]\\s+([0-9]+)', 1) AS INTEGER) END AS width,
         CASE WHEN size_text <> '' THEN TRY_CAST(regexp_extract(size_text, '^P[56]\\s+[0-9]+\\s+([0-9]+)', 1) AS INTEGER) END AS height,
         header_text <> ''
           AND TRY_CAST(regexp_extract(header_text, '([0-9]+)\\s$', 1) AS BIGINT) <= 255
           AND octet_length(content) - length(header_text)
               >= TRY_CAST(regexp_extract(header_text, '^P[56]\\s+([0-9]+)', 1) AS BIGINT)
                  * TRY_CAST(regexp_extract(header_text, '^P[56]\\s+[0-9]+\\s+([0-9]+)', 1) AS BIGINT)
                  * CASE WHEN starts_with(header_text, 'P6') THEN 3 ELSE 1 END AS readable,
         coalesce(regexp_extract(path, '^/data/photos/([^/]+)/', 1), '') AS label
  FROM h)
"""

IMAGE_DIMENSIONS_SQL = f"WITH {_HEADER_SQL} SELECT path, width, height FROM p"

IMAGE_CATALOG_SQL = f"""
WITH {_HEADER_SQL}
SELECT path, modificationTime, label, width, height, length FROM p
WHERE (ends_with(lower(regexp_extract(path, '[^/]*$')), '.ppm') OR ends_with(lower(regexp_extract(path, '[^/]*$')), '.pgm'))
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
"""

IMAGE_SIZE_BY_LABEL_SQL = f"""
WITH {_HEADER_SQL}
SELECT label, count(*) AS n_files, count(*) FILTER (WHERE readable) AS n_readable,
       avg(width) FILTER (WHERE readable) AS avg_width, avg(height) FILTER (WHERE readable) AS avg_height
FROM p GROUP BY label
"""

IMAGE_REQUEST_ERRORS_SQL = f"""
WITH {_HEADER_SQL},
m AS (SELECT "partition", "offset", TRY(decode(value)) AS path FROM topic_messages WHERE topic = 'image-paths')
SELECT m."partition", m."offset", m.path,
       CASE WHEN p.path IS NULL THEN 'missing' WHEN NOT coalesce(p.readable, false) THEN 'undecodable' END AS error
FROM m LEFT JOIN p ON m.path = p.path
"""


# Image file names, any case: .ppm or .pgm.
IMAGE_GLOB = "*.[pP][pPgG][mM]"


def read_photo_root(spark: SparkSession, folder: str, prefix: str = PHOTO_PREFIX_DEFAULT) -> DataFrame:
    """Whole image files under ``folder`` (recursively, filtered by name), paths as ``prefix`` + relative path.

    Spark's scan leaves out files without bytes, so those come from the listing.
    """
    from quarry.sources.files import binary_scan, list_files

    files = binary_scan(spark, folder, glob=IMAGE_GLOB, relative=True)
    changed = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("modificationTime")).cast("timestamp")
    empty = list_files(spark, folder, glob=IMAGE_GLOB).where("length = 0")
    files = files.union(empty.select("path", changed, "length", F.lit("").cast("binary")))
    return files.withColumn("path", F.concat(F.lit(prefix.rstrip("/")), F.col("path")))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def image_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every image file under the photo root with its folder label and size."""
    return ops.catalog(_files(spark, root))


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Width and height of every stored object from its header."""
    return ops.dimensions(_files(spark, root))


def image_size_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per folder label: files, readable images, mean size."""
    return ops.size_by_label(_files(spark, root))


def image_request_errors(spark: SparkSession, root: str) -> DataFrame:
    """For every announced image path: missing, undecodable or fine."""
    messages = read_table(spark, root, "topic_messages").where(F.col("topic") == IMAGE_TOPIC)
    return ops.request_errors(messages, _files(spark, root))


def image_tensor_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Model input tensor (3x224x224, flattened) of every catalogued image; NULL when undecodable."""
    images = ops.catalog(_files(spark, root), keep_content=True)
    return ops.model_inputs(images.select("path", "label", "content"))


def image_model(spark: SparkSession, root: str) -> ops.CentroidModel:
    """The classifier for the store: centroids of its labelled, readable images."""
    return ops.fit_centroid_model(ops.catalog(_files(spark, root), keep_content=True))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    images = ops.catalog(_files(spark, root), keep_content=True)
    return ops.classify(images, image_model(spark, root))


def image_batch_classify(spark: SparkSession, root: str) -> DataFrame:
    """Top class (id, description, score) of every catalogued image, scored in batches of 64."""
    return _classified(spark, root).select(
        "path", "label", F.col("prediction.class").alias("class"), F.col("prediction.desc").alias("desc"),
        F.col("prediction.score").alias("score"), F.col("prediction.error").alias("error"),
    )


def image_network_classify(spark: SparkSession, root: str) -> DataFrame:
    """Top class of every catalogued image by the pretrained network stored beside the images."""
    images = ops.catalog(_files(spark, root), keep_content=True)
    scored = ops.classify(images, ops.LayeredNetwork(read_table(spark, root, "image_network")))
    return scored.select(
        "path", "label", F.col("prediction.class").alias("class_id"), F.col("prediction.desc").alias("description"),
        F.col("prediction.score").cast("double").alias("score"),
    )


def image_classify_or_error(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogued image's prediction as JSON: index and label, or the error."""
    return _classified(spark, root).select("path", ops.prediction_json(F.col("prediction")).alias("prediction"))


def image_first_predictions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Five classified images, folder label beside the predicted class, for a visual check.

    The first readable images by path are chosen before classifying, so only
    those few go through the model.
    """
    from quarry.functions.images import is_readable

    images = ops.catalog(_files(spark, root), keep_content=True)
    chosen = images.where(is_readable("content")).orderBy("path").limit(n)
    scored = ops.classify(chosen, image_model(spark, root))
    return scored.select(
        "path", "label", F.col("prediction.class").alias("class"), F.col("prediction.desc").alias("desc"),
        F.col("prediction.score").alias("score"),
    ).orderBy("path")


def classify_requests(messages: DataFrame, files: DataFrame, model_loader) -> DataFrame:
    """Classify the image each path message names; a JSON error when it is missing or undecodable.

    Only the requested objects are read from the store (their paths filter its scan).
    Each is classified once, where it is read; only its prediction is joined.
    """
    requests = messages.select("partition", "offset", F.col("value").cast("string").alias("path"))
    wanted = restrict_to_keys(files.select("path", "content"), requests)
    scored = ops.classify(wanted, model_loader).select(
        F.col("path").alias("_path"), ops.prediction_json(F.col("prediction")).alias("_prediction")
    )
    return requests.join(scored, requests["path"] == scored["_path"], "left").select(
        "partition", "offset", "path",
        F.coalesce("_prediction", F.lit(ops.error_json("missing"))).alias("prediction"),
    )


def stream_image_classify(spark: SparkSession, root: str) -> DataFrame:
    """Image-path messages streamed in and classified one by one; the predictions appended."""
    messages = stream_table(spark, root, "topic_messages").where(F.col("topic") == IMAGE_TOPIC)
    paths = StreamPaths.under(fresh_work_dir(spark, "image-stream"))
    drain(start_image_classifier(messages, _files(spark, root), image_model(spark, root), paths))
    return read_batches(spark, paths, "partition int, offset bigint, path string, prediction string")


def start_image_classifier(messages: DataFrame, files: DataFrame, model_loader, paths: StreamPaths, trigger="availableNow"):
    """Streaming classifier over path messages; each micro-batch's results land in their own folder."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # The batch is read twice (its paths, then the join), so keep it.
        kept = batch.persist()
        results = classify_requests(kept, files, model_loader)
        results.write.mode("overwrite").parquet(f"{paths.output}/batch-{epoch_id:012d}")
        kept.unpersist()

    return start_batches(messages, paths, handle, trigger=trigger)


def image_label_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per folder label: how often the classifier names images correctly when fitted without them (5 folds)."""
    return ops.label_accuracy(ops.catalog(_files(spark, root), keep_content=True))
