"""Rewriting table references in view SQL into templated-model placeholders.

Only a name directly after the keyword FROM or JOIN (any case, kept as written, then white space) is
rewritten. ``C.S.T`` and ``S.T``, with or without backticks around the whole name, become
``{{source('S','T')}}``; a bare ``T`` becomes ``{{ref('T')}}`` unless the same statement defines ``T``
with WITH. Names consist of letters, digits, ``_`` and ``-``. Everything else, a ``(`` after the
keyword included, is left as written. Quoted strings and comments are not recognised, so a keyword
inside them is treated like any other.

The rewrite is three passes of Spark's ``regexp_replace`` per statement, longest names first, with the
statement's own WITH names excluded from the last pass, so it runs in the JVM over any number of views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"[A-Za-z0-9_-]+"
_KEYWORD = r"(?i)\b(from|join)(\s+)"
_END = r"(?![A-Za-z0-9_.-])"
_THREE_PART = _KEYWORD + rf"(`?)({NAME})\.({NAME})\.({NAME})\3" + _END
_TWO_PART = _KEYWORD + rf"(`?)({NAME})\.({NAME})\3" + _END
_BARE_TAIL = rf"(`?)({NAME})\3" + _END
_FIRST_CTE = rf"(?i)\bwith\s+(?:recursive\s+)?({NAME})\s*(?:\([^)]*\))?\s+as\s*\("
_NEXT_CTE = rf"(?i)\)\s*,\s*({NAME})\s*(?:\([^)]*\))?\s+as\s*\("

SOURCE_PLACEHOLDER = r"\{\{source\('(" + NAME + r")','(" + NAME + r")'\)\}\}"
REF_PLACEHOLDER = r"\{\{ref\('(" + NAME + r")'\)\}\}"


def cte_names(statement: Column) -> Column:
    """The names a statement defines with WITH."""
    return F.array_distinct(
        F.concat(
            F.regexp_extract_all(statement, F.lit(_FIRST_CTE), 1),
            F.regexp_extract_all(statement, F.lit(_NEXT_CTE), 1),
        )
    )


def _rewrite_statement(statement: Column) -> Column:
    s = F.regexp_replace(statement, _THREE_PART, "$1$2{{source('$5','$6')}}")
    s = F.regexp_replace(s, _TWO_PART, "$1$2{{source('$4','$5')}}")
    ctes = cte_names(statement)
    guarded = F.concat(
        F.lit(_KEYWORD + "(?!`?(?:"), F.array_join(ctes, "|"), F.lit(")`?" + _END + ")" + _BARE_TAIL)
    )
    pattern = F.when(F.size(ctes) > 0, guarded).otherwise(F.lit(_KEYWORD + _BARE_TAIL))
    return F.regexp_replace(s, pattern, F.lit("$1$2{{ref('$4')}}"))


def rewrite_table_refs(sql: Column | str) -> Column:
    """The SQL text with table references replaced by source() and ref() placeholders."""
    c = F.col(sql) if isinstance(sql, str) else sql
    statements = F.split(c, ";", -1)
    return F.array_join(F.transform(statements, _rewrite_statement), ";")


def view_sql(catalog_tables: DataFrame) -> DataFrame:
    """``tid, sql``: each distinct view's DDL rewritten with placeholders."""
    views = catalog_tables.where(F.col("table_type").isin("VIEW", "MATERIALIZED VIEW")).select(
        "table_catalog", "table_schema", "table_name", "ddl"
    ).distinct()
    return views.select(
        "table_catalog", "table_schema", "table_name", rewrite_table_refs("ddl").alias("sql")
    )


def view_references(catalog_tables: DataFrame) -> DataFrame:
    """Lineage edges: one row per distinct placeholder in each view's rewritten SQL."""
    rewritten = view_sql(catalog_tables)
    sources = rewritten.select(
        F.col("table_schema").alias("view_schema"),
        F.col("table_name").alias("view_name"),
        F.explode(F.regexp_extract_all("sql", F.lit(SOURCE_PLACEHOLDER), 0)).alias("p"),
    ).select(
        "view_schema",
        "view_name",
        F.lit("source").alias("kind"),
        F.regexp_extract("p", SOURCE_PLACEHOLDER, 1).alias("ref_schema"),
        F.regexp_extract("p", SOURCE_PLACEHOLDER, 2).alias("ref_name"),
    )
    refs = rewritten.select(
        F.col("table_schema").alias("view_schema"),
        F.col("table_name").alias("view_name"),
        F.lit("ref").alias("kind"),
        F.lit(None).cast("string").alias("ref_schema"),
        F.explode(F.regexp_extract_all("sql", F.lit(REF_PLACEHOLDER), 1)).alias("ref_name"),
    )
    return sources.unionByName(refs).distinct()


_COMMENT = r"('(?:[^']|'')*')|--[^\n]*|/\*[\s\S]*?\*/"
_QUOTED = r"'(?:[^']|'')*'"
_READ = rf"(?i)\b(?:from|join)\s+({NAME}(?:\.{NAME}){{0,2}})" + _END


def tables_read(ddl: Column, schema: Column) -> Column:
    """The tables a view's DDL reads, as distinct upper-case ``S.T``; a bare name is in ``schema``.

    Unlike the rewrite, this leaves out comments and quoted text. Names defined by WITH aren't tables.
    """
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(ddl, _COMMENT, "$1 "), _QUOTED, "''"), "`", "")
    own = F.transform(cte_names(text), F.upper)
    names = F.transform(F.regexp_extract_all(text, F.lit(_READ), 1), F.upper)
    names = F.filter(names, lambda n: n.contains(".") | ~F.array_contains(own, n))
    full = F.transform(names, lambda n: F.when(n.contains("."), F.substring_index(n, ".", -2)).otherwise(F.concat(F.upper(schema), F.lit("."), n)))
    return F.array_distinct(full)
