"""Append a DataFrame to a relational table over JDBC, safely re-runnable.

Rows are first written to a staging table named after the load id (replaced
on every attempt), then moved into the target table by one
``INSERT ... SELECT`` in a single transaction that also records the load id in
a ledger table.  A rerun of the same load finds its id in the ledger and
inserts nothing, so no batch is ever written twice.  The caller supplies the
URL and credentials; the JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER = "eventide_loads"


def append_once(df: DataFrame, url: str, table: str, load_id: str, *, user: str | None = None,
                password: str | None = None, driver: str | None = None, batch_size: int = 1000) -> bool:
    """Append ``df`` to ``table`` exactly once for ``load_id``; False if it was already loaded."""
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}
    stage = f"{table}_stage_{load_id}".replace("-", "_")
    df.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, stage, properties=props)
    spark = df.sparkSession
    cols = ", ".join(df.columns)
    return _commit(spark, url, props, table, stage, load_id, cols)


def _commit(spark: SparkSession, url: str, props: dict, table: str, stage: str, load_id: str, cols: str) -> bool:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        try:
            st.executeUpdate(f"CREATE TABLE {LEDGER} (load_id VARCHAR(200) PRIMARY KEY)")
            conn.commit()
        except Exception:
            conn.rollback()
        check = conn.prepareStatement(f"SELECT COUNT(*) FROM {LEDGER} WHERE load_id = ?")
        check.setString(1, load_id)
        rs = check.executeQuery()
        rs.next()
        if rs.getLong(1) > 0:
            conn.rollback()
            return False
        st.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
        mark = conn.prepareStatement(f"INSERT INTO {LEDGER} (load_id) VALUES (?)")
        mark.setString(1, load_id)
        mark.executeUpdate()
        conn.commit()
        st.executeUpdate(f"DROP TABLE {stage}")
        conn.commit()
        return True
    finally:
        conn.close()
