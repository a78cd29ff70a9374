"""Tests for catalog search and listing edge cases, and for table lineage extraction."""

import pytest

from runlens.operators import catalog, code, lineage, resources
from runlens.sources.tables import read_table
from runlens.vocabulary import COMPONENT_KINDS
from tests.helpers import artifact, make_df, rows

# Lineage test cases: (SQL script, tables read, tables written).
SCRIPTS = [
    ("SELECT * FROM a.b x JOIN [A] . [C d] AS y ON x.k = y.k", ["a.b", "a.c d"], []),
    (
        "select 1 from a, b AS x, db..c z where k in (select k from d)",
        ["a", "b", "d", "db..c"],
        [],
    ),
    ("INSERT INTO t (k) SELECT k FROM s WITH (NOLOCK), u", ["s", "u"], ["t"]),
    ("INSERT t SELECT * FROM t", ["t"], ["t"]),
    (
        "MERGE t AS d USING s ON d.k = s.k WHEN MATCHED THEN UPDATE SET v = 1",
        ["s"],
        ["t"],
    ),
    ("MERGE t USING s ON 1 = 1 WHEN NOT MATCHED THEN INSERT VALUES (1)", ["s"], ["t"]),
    (
        "MERGE INTO t USING (SELECT * FROM s) q ON 1 = 1 WHEN MATCHED THEN DELETE;",
        ["s"],
        ["t"],
    ),
    ("DELETE FROM t WHERE k IS DISTINCT FROM v", [], ["t"]),
    ("DELETE TOP (5) x FROM t x JOIN s ON 1 = 1", ["s", "t"], ["t"]),
    ("UPDATE x SET v = EXTRACT(year FROM d) FROM t AS x", ["t"], ["t"]),
    (
        "with r as (select * from s), q (k) as (select k from r) select * into t from q",
        ["s"],
        ["t"],
    ),
    ("with r as (select 1) select * from r; select * from r", ["r"], []),
    (
        "CREATE OR ALTER VIEW v AS SELECT * FROM s\nGO\nDROP TABLE IF EXISTS old",
        ["s"],
        ["old", "v"],
    ),
    ("DROP TABLE old\nTRUNCATE TABLE t", [], ["old", "t"]),
    ("SELECT [valid from], x.into FROM [update log] x", ["update log"], []),
    (
        "-- from a\nselect 'from b; --', [from c] /* join d\n */ from e where n = 'it''s from f'",
        ["e"],
        [],
    ),
    (
        "select * into #tmp from @rows join openrowset(bulk 'x') r on 1 = 1 join dbo.fn (1) f using (k)",
        [],
        [],
    ),
    ("select * from склад.在庫_1", ["склад.在庫_1"], []),
    ("select * from t (NOLOCK)", ["t"], []),
    ("with orders as (select * from orders) select * from orders", ["orders"], []),
    (
        "with up (k) as (select k from a union all select k from up join b on 1 = 1) select * from up",
        ["a", "b"],
        [],
    ),
    ("select * from (with q as (select 1) select * from q) x, q", ["q"], []),
    ("select * from a join b on a.k=b.k, c", ["a", "b", "c"], []),
    ("select * from (a join b on 1=1)", ["a", "b"], []),
    ("select * from (select 1 k from a) q, b", ["a", "b"], []),
    (
        "select k, v from a inner merge join b on 1 = 1 cross apply f(k) c order by k, v",
        ["a", "b"],
        [],
    ),
    (
        "CREATE TABLE t (k int REFERENCES p(k) ON DELETE CASCADE ON UPDATE NO ACTION)",
        [],
        ["t"],
    ),
    (
        "ALTER TABLE t ADD FOREIGN KEY (k) REFERENCES p ON DELETE SET NULL ON UPDATE CASCADE",
        [],
        ["t"],
    ),
    (
        "SET NOCOUNT ON\nDELETE FROM t\nSET IDENTITY_INSERT u ON INSERT u SELECT * FROM s",
        ["s"],
        ["t", "u"],
    ),
    ("DECLARE cur CURSOR FOR SELECT k FROM s\nFETCH NEXT FROM cur INTO @x", ["s"], []),
    ("REVOKE SELECT ON t FROM bob\nGRANT INSERT, UPDATE ON t TO eve", [], []),
    ("/* a /* b */ from ghost */ select 1 from r /* from unclosed", ["r"], []),
    (
        "COPY INTO t FROM 'https://example.com/a.csv'; DROP TABLE u, v",
        [],
        ["t", "u", "v"],
    ),
    ("CREATE TABLE t WITH (DISTRIBUTION = HASH(k)) AS SELECT * FROM s", ["s"], ["t"]),
    (
        f"{'select * from (' * 20_000}select * from deep{') q' * 20_000}, last",
        ["deep", "last"],
        [],
    ),
    (")) from ] , join ; delete", [], []),
    ("", [], []),
]


@pytest.fixture
def artifacts(spark):
    keys = [
        ("notebooks", "Daily_SALES"),
        ("pipelines", "sales"),
        ("datasets", "CAFÉ"),
        ("datasets", "cafe"),
    ]
    return make_df(spark, "artifacts", [artifact(kind, name) for kind, name in keys])


@pytest.mark.parametrize(
    ("pattern", "kinds", "expected"),
    [
        ("sales", None, ["Daily_SALES"]),
        ("café", None, ["CAFÉ"]),
        ("", None, ["CAFÉ", "Daily_SALES", "cafe"]),
        ("", [], []),
        ("", ["notebooks", "notebooks", "pipelines", "unknown"], ["Daily_SALES"]),
    ],
)
def test_search_filters_by_pattern_and_kind(artifacts, pattern, kinds, expected):
    assert rows(catalog.search(artifacts, pattern, kinds), "name") == list(
        zip(expected)
    )


@pytest.mark.parametrize("search", [catalog.search, code.search_code])
def test_search_fails_fast_on_invalid_regex(artifacts, search):
    with pytest.raises(ValueError, match="invalid regular expression"):
        search(artifacts, "(unclosed")


def test_list_by_name_pagination_bounds(artifacts):
    assert rows(
        catalog.list_by_name(artifacts, "datasets", skip=1), "name", "row_no"
    ) == [("cafe", 2)]
    assert catalog.list_by_name(artifacts, "datasets", skip=2, top=5).isEmpty()
    for bounds in ({"skip": -1}, {"top": -1}):
        with pytest.raises(ValueError, match="negative"):
            catalog.list_by_name(artifacts, "datasets", **bounds)


def test_typed_views_support_only_component_kinds(spark, messy_dir):
    artifacts_df = read_table(spark, messy_dir, "artifacts")
    for kind in COMPONENT_KINDS:
        assert (
            len(rows(catalog.build_typed_view(artifacts_df, kind)))
            == artifacts_df.filter(artifacts_df.kind == kind).count()
        )
    with pytest.raises(ValueError, match="kind must be"):
        catalog.build_typed_view(artifacts_df, "pipelines")


def test_inventory_filters_by_kind_and_name(spark):
    keys = [("sparkPools", "a"), ("sparkPools", "b"), ("sqlPools", "a")]
    resources_df = make_df(spark, "compute_resources", [artifact(*key) for key in keys])
    assert (
        rows(resources.build_inventory(resources_df, "sparkPools"), "kind", "name")
        == keys[:2]
    )
    assert (
        rows(resources.build_inventory(resources_df, "sqlPools", "a"), "kind", "name")
        == keys[2:]
    )
    for kwargs in ({"kind": "pools"}, {"name": "a"}):
        with pytest.raises(ValueError, match="kind"):
            resources.build_inventory(resources_df, **kwargs)


def test_table_lineage(spark):
    scripts = [
        artifact("sqlScripts", sql, {"content": {"query": sql}})
        for sql, _, _ in SCRIPTS
    ]
    malformed = [
        artifact("sqlScripts", "cut off", '{"content"'),
        artifact("sqlScripts", "odd", {"content": 7}),
    ]
    lineage_df = lineage.extract_table_lineage(
        make_df(spark, "artifacts", scripts + malformed)
    )
    assert rows(lineage_df, "script_name", "access", "table_name") == sorted(
        (sql, access, table)
        for sql, source_tables, target_tables in SCRIPTS
        for access, tables in (("read", source_tables), ("write", target_tables))
        for table in tables
    )
