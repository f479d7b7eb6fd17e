import random

import duckdb
import pyarrow as pa
import pytest

from isotherm.llm import queries
from isotherm.llm.urls import apply_url_rules, create_rule_table
from isotherm.plain_sql import build_sql_query
from tests.llm.support import collect_by_id, write_corpus, read_table_rows
from tests.support import assert_rows_equal

CASES = {
    "https://Example.COM/en/a?x=/b#c": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://É.net/fr/\n/": ("É.net", "/fr/\n/", "net/fr/", "block"),
    "://net/es/" + "a/" * 20_000: ("net", "/es/" + "a/" * 20_000, "net/es/", "block"),
    "a.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts_match_expected_cases_and_reference_sql(session, tables_dir, tmp_path):
    edge_case_pages = [
        {"page_id": -n, "url": url, "html": None} for n, url in enumerate(CASES, 1)
    ]
    pages = pa.Table.from_pylist(read_table_rows(tables_dir, "pages") + edge_case_pages)
    verdicts_df = queries.url_verdicts(session, write_corpus(tmp_path, pages=pages))
    actual = collect_by_id(verdicts_df, "host", "path", "rule", "verdict")
    assert [actual[page["page_id"]] for page in edge_case_pages] == list(CASES.values())
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        assert_rows_equal(
            verdicts_df,
            connection.sql(build_sql_query("url_verdicts")).to_arrow_table(),
        )


def test_many_rules_with_colliding_prefixes_match_brute_force(session):
    rng = random.Random(1)

    def generate_address(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts + 1)))

    rules = [(rng.choice(["allow", "block"]), *generate_address(3)) for _ in range(200)]
    addresses = [generate_address(5) for _ in range(300)]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "block")

    rows = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(addresses)]
    pages_df = session.createDataFrame(rows, "n long, url string")
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(session, rules), default="block", prefix_bytes=1
    )
    assert collect_by_id(verdicts_df, "rule", "verdict") == {
        n: find_longest_match(*x) for n, x in enumerate(addresses)
    }


def test_preserves_duplicate_rows_and_replaces_conflicting_columns(session):
    row = (None, "http://a.org", "old", "old", "own", "own")
    schema = "n long, url string, Host string, verdict string, row string, `a.b` string"
    rules_df = create_rule_table(
        session, [("block", "ORG", None), ("allow", None, "/"), (None, "a.org", "")]
    )
    verdicts_df = apply_url_rules(session.createDataFrame([row, row], schema), rules_df)
    assert verdicts_df.columns == [
        "n",
        "url",
        "row",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows_equal(
        verdicts_df,
        [(None, "http://a.org", "own", "own", "a.org", "", "org", "block")] * 2,
    )


def test_applies_default_without_rules_and_rejects_unknown_verdicts(session):
    pages_df = session.createDataFrame([(1, "http://a.org/")], "n long, url string")
    assert collect_by_id(
        apply_url_rules(pages_df, create_rule_table(session, [])), "verdict"
    ) == {1: "allow"}
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(
            pages_df, create_rule_table(session, [("deny", "org", "/")])
        ).collect()
