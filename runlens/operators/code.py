"""Extract, summarize and search the code in notebooks and SQL scripts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import with_columns_evaluated_once
from runlens.operators.catalog import validate_pattern
from runlens.operators.definitions import parse_definitions
from runlens.vocabulary import ARTIFACT_KEY, NOTEBOOKS, SQL_SCRIPTS


def build_notebook_inventory(artifacts: DataFrame) -> DataFrame:
    """Summarize each notebook: language, pool, cell counts by type, cells with output, and non-blank code lines."""

    def profile_cell(cell: Column) -> Column:
        non_blank_lines = F.filter(
            _lines(_cell_text(cell)), lambda line: line.rlike(r"[^ \t\r]")
        )
        return F.struct(
            J.string(cell, "$.cell_type").alias("type"),
            (F.size(J.get_array_elements(cell, "$.outputs")) > 0).alias("has_output"),
            F.size(non_blank_lines).alias("lines"),
        )

    notebooks = with_columns_evaluated_once(
        parse_definitions(artifacts, NOTEBOOKS),
        profiles=F.transform(
            J.get_array_elements("definition", "$.cells"), profile_cell
        ),
    )
    languages = (
        J.string("definition", f"{parent}.language_info.name")
        for parent in ("$.metadata", "$")
    )
    return notebooks.withColumns(
        {
            "language": F.coalesce(*languages),
            "pool_name": J.string("definition", "$.bigDataPool.referenceName"),
        }
    ).selectExpr(
        "name",
        "language",
        "pool_name",
        "bigint(size(profiles)) AS cells",
        "bigint(size(filter(profiles, cell -> cell.type = 'code'))) AS code_cells",
        "bigint(size(filter(profiles, cell -> cell.type = 'markdown'))) AS markdown_cells",
        "bigint(size(filter(profiles, cell -> cell.has_output))) AS cells_with_output",
        "aggregate(profiles, 0L, (lines, cell) -> lines + if(cell.type = 'code', cell.lines, 0)) AS code_lines",
    )


def extract_script_texts(artifacts: DataFrame) -> DataFrame:
    """Return ``kind, name, text`` for every SQL script."""
    text = J.string("definition", "$.content.query")
    return parse_definitions(artifacts, SQL_SCRIPTS).select(
        *ARTIFACT_KEY, text.alias("text")
    )


def extract_code_texts(artifacts: DataFrame) -> DataFrame:
    """Return ``kind, name, cell_no, text`` for every notebook code cell (1-based) and SQL script (cell 0)."""
    code_cells = (
        parse_definitions(artifacts, NOTEBOOKS)
        .select(
            *ARTIFACT_KEY,
            F.posexplode(J.array("definition", "$.cells")).alias("position", "cell"),
        )
        .filter(J.string("cell", "$.cell_type") == "code")
        .select(
            *ARTIFACT_KEY,
            F.expr("position + 1L AS cell_no"),
            _cell_text(F.col("cell")).alias("text"),
        )
    )
    return code_cells.unionByName(
        extract_script_texts(artifacts).selectExpr("*", "0L AS cell_no")
    )


def search_code(artifacts: DataFrame, pattern: str) -> DataFrame:
    """Return the code lines that match a Java regex, ignoring ASCII case, with their cell and line numbers."""
    pattern = validate_pattern(artifacts.sparkSession, f"(?i){pattern}")
    return (
        extract_code_texts(artifacts)
        .select(
            *ARTIFACT_KEY,
            "cell_no",
            F.posexplode(_lines(F.col("text"))).alias("position", "line"),
        )
        .filter(F.col("line").rlike(pattern))
        .selectExpr(*ARTIFACT_KEY, "cell_no", "position + 1L AS line_no", "line")
    )


def _cell_text(cell: Column) -> Column:
    """Concatenate a cell's source fragments, which may not align with line boundaries."""
    return F.array_join(
        F.transform(
            J.get_array_elements(cell, "$.source"), lambda fragment: J.string(fragment)
        ),
        "",
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")
