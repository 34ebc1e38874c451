import unicodedata

import pytest
from pyspark.sql.functions import col

from tenantferry.functions.matching import (
    EXACT,
    FOLDED,
    get_matching_rule,
    server_collation,
)
from tenantferry.functions.routing import (
    TENANT_PATTERN,
    extract_database_names,
    routing_key,
)
from tenantferry.functions.text import normalize_name
from tenantferry.sources.scratch import freeze
from tests.compare import records
from tests.samples import create_df


def round_trip_parquet(df):
    """Write to Parquet and read back, since Spark evaluates in-memory rows before it finishes rewriting expressions."""
    return freeze(df.coalesce(1))


def evaluate(spark, expression, values: list) -> list:
    input_df = round_trip_parquet(
        create_df(spark, "text STRING", [(value,) for value in values])
    )
    return [
        row["result"] for row in records(input_df.select(expression.alias("result")))
    ]


STRING_VARIANTS = {
    "case": ("Zoé", "zOÉ"),
    "trailing space": ("ann", "ann  "),
    "leading space": ("ann", " ann"),
    "tab": ("ann", "ann\t"),
    "accent": ("zoé", "zoe"),
    "composition": ("zoé", "zoe\u0301"),
    "width": ("ann_1", "ａｎｎ＿１"),
    "trailing wide space": ("ann", "ann\u3000"),
    "kana": ("さくら", "サクラ"),
    "sharp s": ("strasse", "straße"),
    "capital sharp s": ("STRASSE", "STRAẞE"),
    "final sigma": ("ΟΔΟΣ", "οδοσ"),
    "dotless i": ("aydin", "aydın"),
}
CASE_VARIANTS = {"case", "sharp s", "capital sharp s", "final sigma"}


@pytest.mark.parametrize(
    ("name", "ignored"),
    [
        ("exact", set()),
        ("ci", {"case", "trailing space"}),
        ("Latin1_General_BIN2", {"trailing space"}),
        ("Latin1_General_CS_AS_KS_WS", {"trailing space", "composition"}),
        (
            "Latin1_General_CI_AS_WS",
            CASE_VARIANTS | {"trailing space", "composition", "kana"},
        ),
        (
            "CI_AS",
            STRING_VARIANTS.keys() - {"leading space", "tab", "accent", "dotless i"},
        ),
        ("CI_AI", STRING_VARIANTS.keys() - {"leading space", "tab", "dotless i"}),
    ],
)
def test_matching_rule_ignores_only_expected_differences(spark, name, ignored):
    match = get_matching_rule(name)
    pairs_df = create_df(
        spark,
        "kind STRING, a STRING, b STRING",
        [(kind, *pair) for kind, pair in STRING_VARIANTS.items()],
    )
    for df in (pairs_df, round_trip_parquet(pairs_df)):
        assert {
            row["kind"] for row in records(df.filter(match.key("a") == match.key("b")))
        } == ignored
    assert evaluate(spark, match.key("text"), [None, ""]) == [None, ""]


@pytest.mark.parametrize("name", ["Latin1_General", "CI", "CI_CS_AS"])
def test_invalid_collation_names_are_rejected(name):
    with pytest.raises(ValueError, match="collation"):
        server_collation(name)


@pytest.mark.parametrize(
    ("match", "also_fitting"),
    [
        (EXACT, []),
        (FOLDED, ["EDB_A00001"]),
        (server_collation(), ["EDB_A00001", "ｅｄｂ_a00001"]),
    ],
)
def test_tenant_pattern_underscore_matches_one_character_without_trimming(
    spark, match, also_fitting
):
    matching_names = [
        "edb_a00001",
        "edbXa00001",
        "edb_a0001 ",
        "edb\na0000\n",
        "edb_a😀İ001",
    ]
    other_names = [
        "EDB_A00001",
        "ｅｄｂ_a00001",
        "edb_b00001",
        "edb_a0001",
        "edb_a00001 ",
        "edb_a00001\n",
        "",
        None,
    ]
    results = evaluate(
        spark, match.like("text", TENANT_PATTERN), matching_names + other_names
    )
    assert [
        name
        for name, is_match in zip(matching_names + other_names, results)
        if is_match
    ] == matching_names + also_fitting


def test_routing_key_is_one_quoted_string(spark):
    assert evaluate(spark, routing_key("text"), ["edb_a00001", None]) == [
        "'AGT_TRAD.','edb_a00001.'",
        None,
    ]
    assert evaluate(spark, routing_key("text", "SHOP"), [""]) == ["'SHOP.','.'"]


def test_extracts_database_names_from_malformed_keys(spark):
    assert evaluate(spark, extract_database_names("text"), ["'X.', 'a.b.' ,x"]) == [
        ["x", "a.b"]
    ]


def test_normalize_name_applies_nfkc_and_trims(spark):
    names = [
        "plain",
        " \tann\t ",
        "ｚｏｅ\u0301\u3000",
        "ﬁn²",
        "\u00a0x",
        "😀",
        "a\n",
        "",
    ]
    expected = [unicodedata.normalize("NFKC", name).strip(" \t") for name in names]
    assert evaluate(spark, normalize_name(col("text")), [*names, None]) == [
        *expected,
        None,
    ]
