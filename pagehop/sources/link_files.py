"""Read, validate and write link files.

Each line holds a source id and a target id separated by whitespace. Comment lines start with ``#``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    size,
    split,
    substring,
    when,
)

from pagehop.functions.text import parse_strict_long, trim_whitespace
from pagehop.sources.versions import VersionedFolder, resolve


class MalformedLinksError(ValueError):
    """Raised when a link file has lines that are not valid links, comments or blank."""

    def __init__(self, path: str, n_lines: int, example: str) -> None:
        super().__init__(
            f"{path} has {n_lines} malformed link line(s), such as {example!r}"
        )
        self.n_lines = n_lines
        self.example = example


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` to add ``src``, ``dst`` and ``reason``, dropping comments and blank lines.

    ``reason`` is null for a valid link, and otherwise ``one_field``, ``bad_src`` or ``bad_dst``.
    Fields after the second are ignored. Also supports streaming DataFrames.
    """
    trimmed_line = trim_whitespace(col("line"))
    fields = split(trimmed_line, r"\s+", 3)
    src = parse_strict_long(get(fields, 0))
    dst = parse_strict_long(get(fields, 1))
    reason = (
        when(size(fields) < 2, "one_field")
        .when(src.isNull(), "bad_src")
        .when(dst.isNull(), "bad_dst")
    )
    data_lines = lines.filter(~substring(trimmed_line, 1, 1).isin("", "#"))
    return data_lines.withColumns({"src": src, "dst": dst, "reason": reason})


def valid_links(lines: DataFrame) -> DataFrame:
    """Return the valid links, with ``src`` and ``dst`` in place of ``line``."""
    return parse_link_lines(lines).filter(col("reason").isNull()).drop("line", "reason")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would fail a load, each with its ``reason``."""
    # Fast path: nearly all lines are two short integers, which a regex validates without splitting.
    suspect_lines = lines.filter(~col("line").rlike(r"\A[0-9]{1,18}\s[0-9]{1,18}\z"))
    return (
        parse_link_lines(suspect_lines)
        .filter(col("reason").isNotNull())
        .drop("src", "dst")
    )


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read link files as ``(src, dst)``, keeping duplicates and self-loops.

    The files are validated eagerly, and any malformed line raises :class:`MalformedLinksError`.
    """
    lines = spark.read.schema("line STRING").text(resolve(spark, path))
    n_malformed, example = malformed_lines(lines).agg(count("*"), F.min("line")).first()
    if n_malformed:
        raise MalformedLinksError(path, n_malformed, example)
    return parse_link_lines(lines).select("src", "dst")


def write_links(links: DataFrame, folder: str) -> str:
    """Write one tab-separated line per ``(src, dst)`` row, replacing any previous export.

    Return the path of the written files for use by other tools. :func:`read_links` accepts
    ``folder`` directly.
    """
    with VersionedFolder(links.sparkSession, folder).publish() as version:
        links.select(concat_ws("\t", "src", "dst")).write.text(version.path)
    return version.path
