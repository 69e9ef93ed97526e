"""Reads of the raw input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope import schemas


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table (languoid_files, people_groups, sparql_pages, kg_triples, kg_labels)."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(data_dir, name))


def languoid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "languoid_files")


def people_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "people_groups")


def sparql_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sparql_pages")


def kg_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "kg_triples")


def kg_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "kg_labels")
