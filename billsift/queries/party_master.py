"""Queries for duplicate party records and invoices that do not match the party master data."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import parties
from billsift.operators.spelling import find_similar_parties
from billsift.sources.parquet import ParquetLedger


def twin_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find party pairs where one name's tokens are a subset of the other's."""
    return parties.find_duplicate_parties(ParquetLedger(spark, folder).parties)


def party_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each party to an entity by transitively linking duplicate party records."""
    ledger = ParquetLedger(spark, folder)
    return parties.resolve_party_entities(ledger.parties, ledger.invoices)


def approx_similar_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Find party pairs whose names are likely misspellings of each other."""
    return find_similar_parties(ParquetLedger(spark, folder).parties)


def party_master_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose party is unknown, or whose party name, direction or terms differ from the master record."""
    ledger = ParquetLedger(spark, folder)
    return parties.find_master_mismatches(ledger.invoices, ledger.parties)
