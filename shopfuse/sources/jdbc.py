"""Publishing a keyed table to a relational database over JDBC.

The batch is reduced to one row per key, written to a staging table with
Spark's batched JDBC writer, and merged by the database in one set-based
``MERGE`` statement (SQL:2008; PostgreSQL 15 and later accept it). Keys compare
null-safely. The target is created with its key when it does not exist yet.
Connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfuse.operators.upsert import stage_batch


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, staging: str, keys: list[str], update_cols: list[str],
                    insert_only_cols: list[str]) -> str:
    """The MERGE of a staging table into the target (null-safe key match)."""
    on = " AND ".join(f"(t.{_quote(k)} = s.{_quote(k)} OR (t.{_quote(k)} IS NULL AND s.{_quote(k)} IS NULL))"
                      for k in keys)
    cols = [*keys, *update_cols, *insert_only_cols]
    sets = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in update_cols)
    matched = f"WHEN MATCHED THEN UPDATE SET {sets} " if update_cols else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on} {matched}"
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(map(_quote, cols))}) "
            f"VALUES ({', '.join('s.' + _quote(c) for c in cols)})")


def create_statement(target: str, columns: list[str], keys: list[str]) -> str:
    """A text-column table with a unique key, created only when absent."""
    body = ", ".join(f"{_quote(c)} TEXT" for c in columns)
    return f"CREATE TABLE IF NOT EXISTS {target} ({body}, UNIQUE ({', '.join(map(_quote, keys))}))"


def publish_jdbc(batch: DataFrame, url: str, target: str, keys: list[str], update_cols: list[str],
                 insert_only_cols: list[str] | None = None, order_cols: list[str] | None = None,
                 properties: dict | None = None) -> None:
    """Upsert ``batch`` into ``target``: stage one row per key, then one database-side merge."""
    insert_only_cols = insert_only_cols or []
    props = dict(properties or {})
    staged = stage_batch(batch, keys, update_cols, insert_only_cols, order_cols or keys)
    staging = f"{target}_staging"
    staged.write.mode("overwrite").jdbc(url, staging, properties=props)
    jvm = batch.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.execute(create_statement(target, [*keys, *update_cols, *insert_only_cols], keys))
        stmt.execute(merge_statement(target, staging, keys, update_cols, insert_only_cols))
        conn.commit()
    finally:
        conn.close()
