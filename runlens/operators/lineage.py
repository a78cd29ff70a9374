"""Extract table-level lineage (reads and writes) from stored SQL scripts.

Scripts are exploded into tokens. Window functions assign each token its statement, parenthesis scope and clause, and
identify the names that follow keywords such as FROM or INTO. Joins then exclude CTE names and resolve aliases. This
covers queries, DML and DDL in T-SQL and similar dialects without a full parser.
Dynamic SQL built in strings at run time is not detected. A window partition never spans more than one script.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runlens.functions.sql_tokens import tokenize_sql
from runlens.operators.code import extract_script_texts
from runlens.plans.materialize import Stages

READ, WRITE = "read", "write"
_SUBQUERY = "subquery"

# Keywords that start a statement, grouped by statement type.
_DML_VERBS = ("delete", "insert", "merge", "update")
_DDL_VERBS = ("alter", "create", "drop", "truncate")
_OTHER_VERBS = (
    "copy",
    "declare",
    "deny",
    "exec",
    "execute",
    "fetch",
    "grant",
    "print",
    "restore",
    "revoke",
    "use",
)
_VERBS = ("select", *_DML_VERBS, *_DDL_VERBS, *_OTHER_VERBS)
# A verb adjacent to these tokens does not start a statement, e.g. GRANT SELECT or ON DELETE CASCADE.
_NON_VERB_PREDECESSORS = (
    ",",
    "after",
    "deny",
    "do",
    "for",
    "grant",
    "key",
    "of",
    "or",
    "revoke",
    "then",
)
_NON_VERB_SUCCESSORS = ("cascade", "join", "no", "restrict", "set")
# Keywords allowed between a DDL verb and TABLE or VIEW, and between a keyword and its table name.
_MODIFIERS = ("external", "materialized", "replace", "temp", "temporary")
_SKIPPED_KEYWORDS = (
    "exists",
    "from",
    "if",
    "into",
    "lateral",
    "not",
    "overwrite",
    "percent",
    "recursive",
    "table",
)
# Keywords that end a FROM clause, and others that can appear in place of a table name or alias.
_SET_OPERATORS = ("except", "intersect", "union")
_CLAUSES = (
    *_SET_OPERATORS,
    "for",
    "group",
    "having",
    "limit",
    "option",
    "order",
    "output",
    "qualify",
    "returning",
    "set",
    "values",
    "view",
    "where",
    "window",
)
_KEYWORDS = (
    *_VERBS,
    *_CLAUSES,
    *_SKIPPED_KEYWORDS,
    "as",
    "cross",
    "full",
    "inner",
    "join",
    "left",
    "natural",
    "on",
    "outer",
    "right",
    "statistics",
    "using",
    "when",
    "with",
)
# Parentheses that start with one of these contain table hints rather than function arguments.
_TABLE_HINTS = (
    "holdlock",
    "noexpand",
    "nolock",
    "nowait",
    "paglock",
    "readcommitted",
    "readpast",
    "readuncommitted",
    "repeatableread",
    "rowlock",
    "serializable",
    "snapshot",
    "tablock",
    "tablockx",
    "updlock",
    "xlock",
)

_STATEMENT_KEY = ["script", "section", "statement"]


def extract_table_lineage(artifacts: DataFrame) -> DataFrame:
    """Count statements per ``script_name``, ``table_name`` and ``access`` (read or write).

    Table names are lowercased and unquoted. Comments, string literals, common table expressions (CTEs),
    temporary tables, table variables and table-valued functions are excluded.
    """
    stages = Stages(artifacts.sparkSession, "lineage")
    script_hash = F.unhex(
        F.md5(F.concat_ws(":", F.length("name"), "name", "text"))
    ).alias("script")
    scripts = stages.save(
        extract_script_texts(artifacts).select(
            script_hash, F.col("name").alias("script_name"), "text"
        )
    )
    texts = scripts.select("script", "text").repartition("script").distinct()
    tokens = texts.select(
        "script", F.posexplode_outer(tokenize_sql("text")).alias("place", "token")
    )
    refs_and_scopes = stages.save(
        _extract_references_and_scopes(
            _with_roles(_with_statement_scopes(_with_verbs(tokens)))
        )
    )

    references = refs_and_scopes.filter(F.col("role").isin(READ, WRITE))
    cte_scopes = refs_and_scopes.filter("role IS NULL").select(
        F.struct(*_STATEMENT_KEY).alias("owner"), "subquery.*"
    )
    is_cte_reference = (F.struct(*_STATEMENT_KEY) == F.col("owner")) & F.expr(
        "name = alias_name AND place BETWEEN start AND end"
    )
    tables = references.join(cte_scopes, is_cte_reference, "left_anti")

    # The target of an UPDATE or DELETE may be the alias of one of its sources.
    sources = (
        tables.filter(F.col("role") == READ)
        .groupBy(*_STATEMENT_KEY, "alias")
        .agg(F.min_by("name", "place"))
    )
    resolved = tables.join(
        sources.toDF(*_STATEMENT_KEY, "name", "source"),
        [*_STATEMENT_KEY, "name"],
        "left",
    )
    table_name = F.coalesce(
        F.when(F.col("role") == WRITE, F.col("source")), "name"
    ).alias("table_name")
    return (
        resolved.select(*_STATEMENT_KEY, table_name, F.col("role").alias("access"))
        .filter(~F.col("table_name").rlike("^[#@]"))
        .join(scripts.drop("text"), "script")
        .groupBy("script_name", "table_name", "access")
        .agg(F.count_distinct(*_STATEMENT_KEY).alias("statements"))
    )


def _with_verbs(tokens: DataFrame) -> DataFrame:
    """Add columns for the adjacent tokens, and set ``verb`` to the token if it starts a query or statement."""
    offsets = {"previous": -1, "next": 1, "second": 2, "third": 3}
    tokens = tokens.withColumns(
        {
            name: F.lead("token", offset, "").over(_token_window("script"))
            for name, offset in offsets.items()
        }
    )
    token = F.col("token")
    precedes_cte_name = _is_identifier("next") & F.expr(
        "second = '(' OR second = 'as' AND third = '('"
    )
    is_cursor_query = F.expr("previous = 'for' AND token = 'select'")
    in_non_verb_context = F.col("previous").isin(
        *_NON_VERB_PREDECESSORS
    ) & ~is_cursor_query | F.col("next").isin(*_NON_VERB_SUCCESSORS)
    is_verb = token.isin(*_VERBS) & ~in_non_verb_context | (token == "with") & (
        precedes_cte_name | F.expr("next = 'recursive'")
    )
    return tokens.withColumn("verb", F.when(is_verb, token))


def _with_statement_scopes(tokens: DataFrame) -> DataFrame:
    """Add the semicolon-delimited ``section``, the ``statement`` within it, and parenthesis ``depth`` and ``scope``.

    Semicolons are optional, so a top-level verb starts a new statement unless it continues the current one.
    Parentheses belong to the scope they enclose, and unmatched closing parentheses are ignored.
    """
    token = F.col("token")
    verb = F.col("verb")
    section_window = _token_window("script", "section")
    paren_balance = F.count_if(token == "(").over(section_window) - F.count_if(
        F.col("previous") == ")"
    ).over(section_window)
    top_level_keyword = F.when(
        F.col("depth") == 0,
        F.when(token.isin(*_SET_OPERATORS, "values"), token).otherwise(verb),
    )
    previous_keyword = F.last(top_level_keyword, ignorenulls=True).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_statement = (
        F.when(F.col("leading").isin(*_SET_OPERATORS), verb == "select")
        .when(F.col("leading") == "with", verb.isin("select", *_DML_VERBS))
        .when(
            F.col("leading").isin("alter", "create", "insert"),
            verb.isin("select", "with"),
        )
        .otherwise(False)
    )
    scope_start = F.when(
        token == "(", F.struct("place", (F.col("previous") == "as").alias("follows_as"))
    )
    return (
        tokens.withColumn(
            "section", F.count_if(token == ";").over(_token_window("script"))
        )
        .withColumn("balance", paren_balance)
        .withColumn(
            "depth",
            F.col("balance") - F.least(F.min("balance").over(section_window), F.lit(0)),
        )
        .withColumn("leading", previous_keyword)
        .withColumn(
            "statement",
            F.count_if(
                F.expr("depth = 0 AND verb IS NOT NULL") & ~continues_statement
            ).over(section_window),
        )
        .withColumn(
            "scope", F.max(scope_start).over(_token_window(*_STATEMENT_KEY, "depth"))
        )
    )


def _with_roles(tokens: DataFrame) -> DataFrame:
    """Add the ``role`` of each identifier introduced by a keyword: source table, target table or CTE name."""
    token = F.col("token")
    previous = F.col("previous")
    current_verb = F.col("governing")
    scope_window = _token_window(*_STATEMENT_KEY, "scope")
    is_from = (
        (token == "from")
        & current_verb.isin("select", "update", "delete")
        & ~previous.isin("distinct", "delete")
    )
    is_from_or_join = is_from | (token == "join")
    clause_boundary = F.when(is_from_or_join, True).when(
        F.isnotnull("verb") | token.isin(*_CLAUSES), False
    )
    in_from_clause = F.equal_null(
        F.last(clause_boundary, ignorenulls=True).over(scope_window), F.lit(True)
    )
    is_table_ddl = (
        token.isin("table", "view")
        & current_verb.isin(*_DDL_VERBS)
        & previous.isin(*_DDL_VERBS, *_MODIFIERS)
    )
    continues_drop_list = (
        (token == ",")
        & (current_verb == "drop")
        & F.bool_or(is_table_ddl).over(scope_window)
    )
    is_into = (token == "into") & current_verb.isin("select", "copy", *_DML_VERBS)
    keyword_role = (
        F.when(
            F.col("verb").isin(*_DML_VERBS)
            | is_into
            | is_table_ddl
            | continues_drop_list,
            WRITE,
        )
        .when(is_from_or_join | (token == ",") & in_from_clause, READ)
        .when(
            (token == "using") & current_verb.isin("merge", "delete") & ~in_from_clause,
            READ,
        )
        .when(
            (F.col("verb") == "with") | (token == ",") & (current_verb == "with"),
            _SUBQUERY,
        )
    )

    # Forward-fill the role over skipped keywords to the end of the phrase. Only READ propagates into parentheses.
    phrase_window = _token_window(*_STATEMENT_KEY, "phrase")
    first_role = F.first("announced", ignorenulls=True).over(phrase_window)
    expected_role = F.when(
        (first_role == READ) | ~F.bool_or(token == "(").over(phrase_window), first_role
    )
    return (
        tokens.withColumn(
            "governing", F.last("verb", ignorenulls=True).over(scope_window)
        )
        .withColumn("announced", keyword_role)
        .withColumn(
            "phrase",
            F.count_if(~token.isin("(", *_SKIPPED_KEYWORDS)).over(
                _token_window(*_STATEMENT_KEY)
            ),
        )
        .withColumn("expected", expected_role)
        .withColumn(
            "role",
            F.when(
                _is_identifier("token"),
                F.lag("expected").over(_token_window(*_STATEMENT_KEY)),
            ),
        )
    )


def _extract_references_and_scopes(tokens: DataFrame) -> DataFrame:
    """Return references with their aliases, plus null-role rows whose ``subquery`` column holds a CTE's scope.

    A CTE is visible from the end of its definition, or a possibly recursive UNION in it, until its outer scope ends.
    """
    is_function_call = F.expr(f"role = '{READ}' AND next = '('") & ~F.col(
        "second"
    ).isin(*_TABLE_HINTS)
    starts_cte_scope = F.expr("scope.follows_as AND token IN (')', 'union')")
    scope_end = F.max("place").over(Window.partitionBy(*_STATEMENT_KEY, "scope"))
    cte = F.struct(
        _normalize_identifier("token").alias("alias_name"),
        F.nvl2("scope", "scope_end", F.lit(2**31 - 1)).alias("end"),
    )
    depth_window = _token_window(
        *_STATEMENT_KEY, F.col("depth") - F.isnull("role").cast("int")
    )
    last_cte = F.last(F.when(F.col("role") == _SUBQUERY, cte), ignorenulls=True).over(
        depth_window
    )
    return (
        tokens.withColumns(
            {"scope_end": scope_end, "alias": F.expr("if(next = 'as', second, next)")}
        )
        .filter(F.isnotnull("role") & ~is_function_call | starts_cte_scope)
        .select(
            *_STATEMENT_KEY,
            "place",
            "role",
            _normalize_identifier("token").alias("name"),
            F.when(_is_identifier("alias"), _normalize_identifier("alias")).alias(
                "alias"
            ),
            last_cte.withField("start", F.col("place")).alias("subquery"),
        )
    )


def _token_window(*partition_cols: str | Column) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("place")


def _is_identifier(col_name: str) -> Column:
    return F.col(col_name).rlike(r'^[\["`#@_\p{L}]') & ~F.col(col_name).isin(*_KEYWORDS)


def _normalize_identifier(col_name: str) -> Column:
    return F.regexp_replace(col_name, r'\s*(\.)\s*|[\[\]"`]', "$1")
