"""Reader for ledgers that store each table as `<name>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from billsift import schemas
from billsift.schemas import Table


class ParquetLedger:
    """Reads the Parquet tables in `folder` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(
        self, table: Table, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly added files."""
        reader = self.spark.readStream.schema(table.ddl)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source rejects a single-file path but accepts a glob matching only that path.
        return reader.parquet(f"{self.folder}/{{{table.name}}}.parquet")

    @property
    def parties(self) -> DataFrame:
        return self.read(schemas.PARTIES)

    @property
    def invoices(self) -> DataFrame:
        return self.read(schemas.INVOICES)

    @property
    def line_items(self) -> DataFrame:
        return self.read(schemas.LINE_ITEMS)

    @property
    def ground_truth(self) -> DataFrame:
        return self.read(schemas.GROUND_TRUTH)

    @property
    def pair_reviews(self) -> DataFrame:
        return self.read(schemas.PAIR_REVIEWS)

    @property
    def invoice_updates(self) -> DataFrame:
        return self.read(schemas.INVOICE_UPDATES)

    @property
    def invoice_feed(self) -> DataFrame:
        return self.read(schemas.INVOICE_FEED)

    @property
    def line_feed(self) -> DataFrame:
        return self.read(schemas.LINE_FEED)
