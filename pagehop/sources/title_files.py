"""Read and write title files: headerless UTF-8 TSV with a page id and a title on each line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    ifnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split_part,
    when,
)

from pagehop.functions.text import parse_strict_long
from pagehop.sources.versions import VersionedFolder, resolve

# Fields are tab-delimited. Quoted fields may contain tabs and use backslash escapes.
QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
FIELD_PATTERN = rf"({QUOTED_PATTERN}(?=\t|\z)|[^\t]*+)"
FIRST_TWO_FIELDS_PATTERN = rf"(?s)\A{FIELD_PATTERN}(?:\t{FIELD_PATTERN})?"


def read_title_fields(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> DataFrame:
    """Read title files as ``(page_id, page_title)``, without normalizing the titles.

    Blank lines are skipped and extra fields dropped. An invalid id or a missing title becomes null
    and the row is kept. A leading byte-order mark is stripped from each file.
    Set ``partition_column`` to read files in ``column=value`` partition directories.
    """
    schema = (
        f"line STRING, {partition_column} STRING" if partition_column else "line STRING"
    )
    # Spark reads an empty partition value back as null.
    lines = spark.read.schema(schema).text(resolve(spark, path)).fillna("")
    non_blank_lines = lines.filter(btrim("line", lit(" \t")) != "")
    fields = {
        "page_id": parse_strict_long(_extract_field(1)),
        "page_title": nullif(_extract_field(2), lit("")),
    }
    return non_blank_lines.withColumns(fields).select(*fields, *lines.columns[1:])


def _extract_field(position: int) -> Column:
    raw_field = regexp_extract("line", FIRST_TWO_FIELDS_PATTERN, position)
    unquoted = regexp_replace(raw_field, r'\A"|"\z|\\(["\\])', "$1")
    return (
        when(~col("line").contains('"'), split_part("line", lit("\t"), lit(position)))
        .when(raw_field.rlike(rf"(?s)\A{QUOTED_PATTERN}\z"), unquoted)
        .otherwise(raw_field)
    )


def read_titles(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> DataFrame:
    """Read title files with :func:`read_title_fields` and lowercase the titles for search."""
    titles = read_title_fields(spark, path, partition_column)
    return titles.withColumn("page_title", lower("page_title"))


def write_titles(titles: DataFrame, folder: str) -> str:
    """Write ``(page_id, page_title)`` rows with a non-null id, replacing any previous export.

    Each page is one line, so line breaks in a title become spaces; all other text is preserved.
    Returns the data file directory for external tools; pass ``folder`` to :func:`read_titles`.
    """
    title = regexp_replace(ifnull("page_title", lit("")), "[\r\n]", " ")
    quoted = concat(lit('"'), regexp_replace(title, r'["\\]', r"\\$0"), lit('"'))
    field = when(title.startswith('"') | title.contains("\t"), quoted).otherwise(title)
    lines = titles.filter(col("page_id").isNotNull()).select(
        concat_ws("\t", "page_id", field)
    )
    with VersionedFolder(titles.sparkSession, folder).publish() as version:
        lines.write.text(version.path)
    return version.path
