"""Relational export: replace the rows of a database table in batches, keeping old rows on failure.

The database comes from the caller (URL, driver, credentials); nothing is hard-coded. The new rows
go to a staging table first. Only when every row is in does one transaction empty the target and
its dependents and copy the staged rows over, so a failed insert leaves the old content in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lexiscope import schemas


def catalogue_ddl(table: str) -> str:
    """The target table: glottocode unique and not null, name and level not null, column widths."""
    lim = schemas.CATALOGUE_LIMITS
    return (f"CREATE TABLE {table} ("
            f"glottocode VARCHAR({lim['glottocode']}) NOT NULL PRIMARY KEY, "
            f"name VARCHAR({lim['name']}) NOT NULL, level VARCHAR({lim['level']}) NOT NULL, "
            f"countries VARCHAR({lim['countries']}), macroareas VARCHAR({lim['macroareas']}), "
            f"latitude DOUBLE PRECISION, longitude DOUBLE PRECISION, iso639_3 VARCHAR({lim['iso639_3']}), "
            f"status VARCHAR({lim['status']}))")


def _connection(spark: SparkSession, url: str, props: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    rs = meta.getTables(None, None, table.upper(), None)
    found = rs.next()
    rs.close()
    if found:
        return True
    rs = meta.getTables(None, None, table, None)
    found = rs.next()
    rs.close()
    return found


def export_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, ddl: str,
                props: Mapping[str, str], dependents: Sequence[str] = (), batch_size: int = 500) -> DataFrame:
    """Replace table's rows with df and empty its dependents; return the table read back."""
    staging = f"{table}_staging"
    conn = _connection(spark, url, props)
    try:
        stmt = conn.createStatement()
        if not _table_exists(conn, table):
            stmt.executeUpdate(ddl)
        if _table_exists(conn, staging):
            stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.executeUpdate(ddl.replace(f"CREATE TABLE {table} (", f"CREATE TABLE {staging} (", 1))
        stmt.close()
    finally:
        conn.close()
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", staging)
     .option("batchsize", batch_size).options(**props).save())
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for dep in dependents:
            if _table_exists(conn, dep):
                stmt.executeUpdate(f"DELETE FROM {dep}")
        stmt.executeUpdate(f"DELETE FROM {table}")
        cols = ", ".join(df.columns)
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()
