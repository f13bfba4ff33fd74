"""WARC archiving of the web pages in a corpus."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import warc
from riskloom.llm.corpus import read_table
from riskloom.sources.workspace import create_scratch_folder


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back each page's record."""
    archive_dir = f"{create_scratch_folder(spark, 'pages')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_RECORDS_SQL = """
SELECT page_id, strlen(body) AS payload_bytes,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS body, max(page_id) OVER (PARTITION BY body) AS original FROM pages)
"""
