"""Lake layout: where each feed's landed data and stream checkpoint live, on any Hadoop filesystem URI.

A checkpoint and its sink folder are a pair. A new checkpoint pointed at a folder that a stream already wrote
would silently skip batch ids the folder has logged, so landing refuses mismatched pairs (`bind_checkpoint`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadlake.feeds import Feed

SINK_LOG = "_spark_metadata"
PAIR_MARKER = "_roadlake_sink"


@dataclass(frozen=True)
class LakeTarget:
    data: str
    checkpoint: str


def lake_target(root: str, feed: Feed | str) -> LakeTarget:
    """`<root>/data/<topic>` for rows and `<root>/checkpoints/<topic>` for the stream's progress."""
    topic = feed if isinstance(feed, str) else feed.topic
    root = root.rstrip("/")
    return LakeTarget(f"{root}/data/{topic}", f"{root}/checkpoints/{topic}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly or in partition sub-folders of `folder`, skipping logs and hidden files."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        rel = p.toString()[len(fs.makeQualified(hpath).toString()):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            found.append(p.toString())
    return found


class CheckpointMismatch(RuntimeError):
    """A checkpoint and a sink folder that do not belong together."""


def bind_checkpoint(spark: SparkSession, checkpoint: str, data: str) -> None:
    """Record that `checkpoint` drives the sink at `data`, or refuse if either already belongs elsewhere."""
    marker = f"{checkpoint.rstrip('/')}/{PAIR_MARKER}"
    if path_exists(spark, marker):
        bound = read_text(spark, marker).strip()
        if bound != data.rstrip("/"):
            raise CheckpointMismatch(f"checkpoint {checkpoint} belongs to {bound}, not to {data}")
        return
    if path_exists(spark, f"{data.rstrip('/')}/{SINK_LOG}"):
        raise CheckpointMismatch(f"{data} was written by another stream; resume it with that stream's checkpoint")
    write_text(spark, marker, data.rstrip("/"))
