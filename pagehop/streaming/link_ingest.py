"""Streaming ingestion of links from raw dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, posexplode
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagehop.operators.frames import literal_table
from pagehop.sources.link_files import malformed_lines, valid_links
from pagehop.sources.tables import DUMP_LINES_SCHEMA
from pagehop.sources.upsert_table import UpsertTable
from pagehop.streaming.running import for_each_batch, start

LINKS_SCHEMA = "line_id BIGINT, dump_name STRING, src BIGINT, dst BIGINT"
QUARANTINE_SCHEMA = f"{DUMP_LINES_SCHEMA}, reason STRING"


class LinkIngest:
    """Appends valid links, quarantines malformed lines and maintains per-page link counts.

    Unlike in a batch load, a malformed line does not block the rest of its dump.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._counts = UpsertTable(spark, f"{folder}/counts", ["dump_name", "id"])

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of ``(line_id, dump_name, line)``, with one query per output table."""
        links = valid_links(lines)
        endpoints = links.select(
            "dump_name", posexplode(array("src", "dst")).alias("end", "id")
        )
        counts = endpoints.groupBy("dump_name", "id").agg(
            count_if(col("end") == 0).alias("n_out"),
            count_if(col("end") == 1).alias("n_in"),
        )
        self._counts.create_if_absent(
            literal_table(self._spark, [], counts.schema.toDDL())
        )
        writers = {
            "links": self._append(links, "links"),
            "quarantine": self._append(malformed_lines(lines), "quarantine"),
            "counts": for_each_batch(counts, self._counts.merge),
        }
        return [
            start(
                lines.sparkSession, writer, f"{self._folder}/progress/{name}", interval
            )
            for name, writer in writers.items()
        ]

    def _append(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", f"{self._folder}/{table_name}"
        )

    def read(self) -> DataFrame:
        """Return each page's out-degree and in-degree as ``(dump_name, id, n_out, n_in)``."""
        return self._counts.read()

    def links(self) -> DataFrame:
        """Return ``(line_id, dump_name, src, dst)`` for every link ingested so far."""
        return self._spark.read.schema(LINKS_SCHEMA).parquet(f"{self._folder}/links")

    def quarantined(self) -> DataFrame:
        """Return ``(line_id, dump_name, line, reason)`` for every malformed line seen so far."""
        return self._spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self._folder}/quarantine"
        )
