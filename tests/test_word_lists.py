"""Tests for parsing word lists and building lexicons. The malformed lines are synthetic test data."""

from decimal import Decimal

import pytest

from crowdtone.operators import lexicons, word_lists
from crowdtone.plans.lexicons import build_lexicons
from crowdtone.sources.inputs import Locations, read_text_lines
from crowdtone.sources.table import Table
from tests.support import (
    WORD_LISTS,
    assert_tables_equal,
    create_input_df,
    collect_records,
    rows,
    override_spark_conf,
    write_inputs,
)

VALID_SCORES = {
    ".5": "0.5",
    "5.": "5",
    " +0.6 ": "0.6",
    "2.5E-2": "0.025",
    "-0": "0",
    "0e999": "0",
    "1e-999": "0",
    "0.0000000000000000016": "2e-18",
    "999999.999999999999999999": "999999.999999999999999999",
    "0.001e8": "100000",
    "0" * 50 + "1." + "0" * 50: "1",
}
INVALID_SCORES = [
    "",
    ".",
    "n/a",
    "NaN",
    "Infinity",
    "0,5",
    "1e",
    "1d",
    "0x1",
    "1 2",
    "١",
    "1000000",
    "-1e6",
    "1e999",
]


def lines(spark, name):
    return create_input_df(spark, f"{name}_lines", WORD_LISTS[f"{name}_lines"])


def test_scores_must_be_decimals_with_magnitude_below_one_million(spark):
    raw_scores = [*VALID_SCORES, *INVALID_SCORES]
    parsed_df = word_lists.parse_lines(
        {
            "phrase": create_input_df(
                spark,
                "phrase_lines",
                [f"term\t{raw_score}" for raw_score in raw_scores],
            )
        }
    )
    actual = {
        raw_scores[row["line_no"] - 1]: (row["status"], row["score"])
        for row in collect_records(parsed_df)
    }
    expected_valid = {
        raw_score: ("entry", Decimal(value))
        for raw_score, value in VALID_SCORES.items()
    }
    assert actual == expected_valid | dict.fromkeys(INVALID_SCORES, ("malformed", None))


def test_emotion_lines_must_contain_digit_one_in_any_position(spark):
    terms = {
        term
        for (term,) in rows(
            word_lists.load_emotion_lexicon(lines(spark, "emotion")), "term"
        )
    }
    assert terms == {"glad", "grim", "shock", "b1g"}


def test_affect_lines_that_resemble_the_header_are_skipped(spark):
    entries = rows(word_lists.load_affect_lexicon(lines(spark, "affect")))
    assert entries == [
        (2, "glad", 0.5),
        (3, "calm", -1),
        (4, "calm", 0.25),
        (5, "grim", -0.5),
    ]


def test_deduplication_keeps_last_line_after_stripping_hash_signs(spark):
    entries_df = word_lists.load_phrase_lexicon(
        lines(spark, "phrase").orderBy("raw_line", ascending=False)
    )
    assert rows(
        lexicons.search_lexicon(lexicons.resolve_duplicate_terms(entries_df), "ee")
    ) == [("cheer", 0.5)]


def test_negative_emotions_negate_only_positive_scores(spark):
    signed_df = lexicons.apply_emotion_polarity(
        word_lists.load_hashtag_lexicon(lines(spark, "hashtag"))
    )
    assert rows(signed_df.filter("emotion = 'negative'"), "term", "score") == [
        ("#gutted", -1.5),
        ("calm", -0.25),
        ("ref", -0.75),
    ]
    assert rows(lexicons.net_term_scores(signed_df).filter("term = 'ref'")) == [
        ("ref", -0.5, "negative")
    ]


def test_stopwords_preserve_case_and_whitespace(spark):
    stopwords_df = word_lists.load_stopwords(
        create_input_df(spark, "stopword_lines", ["a,,The", " b,a", ""])
    )
    assert rows(stopwords_df) == [(" b",), ("The",), ("a",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_files_and_tables_produce_same_lexicons(spark, tmp_path, line_end):
    for name, content in WORD_LISTS.items():
        (tmp_path / f"{name}.txt").write_bytes(
            (line_end.join(content) + line_end).encode()
        )
    tables = write_inputs(tmp_path / "tables")
    assert_tables_equal(
        build_lexicons(spark, Locations("unused", word_lists=str(tmp_path))),
        build_lexicons(spark, tables),
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    content = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    (tmp_path / "list.txt").write_text("\n".join(content))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert rows(read_text_lines(spark, str(tmp_path / "list.txt"))) == list(
            enumerate(content, 1)
        )


def test_malformed_lines_are_quarantined_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    build_lexicons(
        spark,
        write_inputs(tmp_path / "old", affect_lines=["gone,0,0,1", "broken"]),
        tmp_path / "out",
    )
    data = write_inputs(
        tmp_path / "new", affect_lines=["fresh,0,0,1", ",0,0,1", "weight"]
    )
    lexicons_df = build_lexicons(spark, data, tmp_path / "out")
    assert rows(lexicons_df.filter("lexicon = 'affect'"), "term") == [("fresh",)]
    assert rows(Table(spark, tmp_path / "out/malformed_lines").read()) == [
        ("affect", 2, ",0,0,1")
    ]
