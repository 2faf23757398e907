"""Parsers for the raw word lists. Each list is a DataFrame of ``(line_no, raw_line)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdtone.functions.exact import SCORE_TYPE
from crowdtone.operators.shaping import union_all


@dataclass(frozen=True)
class Layout:
    """A word list's separator, and the SQL expressions that parse an entry from ``raw_line`` and its ``fields``."""

    separator: str
    term: str
    score: str
    emotion: str = "CAST(NULL AS string)"
    skipped: str = "false"


# File formats of the four word lists. Skip rules match against the whole line, so the term "b1g"
# passes the check for a flag of 1, and "overweight" is skipped along with the header.
LAYOUTS = {
    "emotion": Layout(
        "\t",
        term="get(fields, 0)",
        emotion="get(fields, 1)",
        score="get(fields, 2)",
        skipped="raw_line NOT LIKE '%1%'",
    ),
    "hashtag": Layout(
        "\t", emotion="get(fields, 0)", term="get(fields, 1)", score="get(fields, 2)"
    ),
    "phrase": Layout("\t", term="replace(get(fields, 0), '#')", score="get(fields, 1)"),
    "affect": Layout(
        ",",
        term="get(fields, 0)",
        score="get(fields, 3)",
        skipped="raw_line LIKE '%weight%'",
    ),
}

# A valid score is a decimal number with at most six integer digits. Near-zero values are detected
# as doubles, because a decimal cast can't handle extreme exponents.
_VALID_SCORE_SQL = rf"""
    CASE WHEN NOT number RLIKE r'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z' THEN NULL
         WHEN abs(try_cast(number AS double)) < 1e-20 THEN CAST(0 AS {SCORE_TYPE})
         WHEN try_cast(number AS decimal(38,32)) IS NOT NULL THEN try_cast(number AS {SCORE_TYPE})
    END"""
_STATUS_SQL = "CASE WHEN skipped THEN 'skipped' WHEN term <> '' AND score IS NOT NULL THEN 'entry' ELSE 'malformed' END"


def parse_lines(
    word_lists: Mapping[str, DataFrame], layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse every line of the given word lists into ``(lexicon, line_no, raw_line, status, term, emotion, score)``.

    ``status`` is skipped, malformed or entry. The last three columns are populated only for entries.
    A list that already provides ``fields`` is not split again.
    """

    def build_case_sql(attr: str, template: str = "{}") -> str:
        cases = [
            f"WHEN '{name}' THEN {template.format(getattr(layouts[name], attr))}"
            for name in word_lists
        ]
        return f"CASE lexicon {' '.join(cases)} END"

    cols = ["lexicon", "line_no", "raw_line"]
    fields_sql = {
        name: "fields" if "fields" in raw.columns else "NULL"
        for name, raw in word_lists.items()
    }
    lines = union_all(
        raw.selectExpr(
            f"'{name}' AS lexicon",
            *cols[1:],
            f"CAST({fields_sql[name]} AS array<string>) AS given",
        )
        for name, raw in word_lists.items()
    )
    split_sql = (
        "coalesce(given, " + build_case_sql("separator", "split(raw_line, '{}')") + ")"
    )
    entry_exprs = [
        f"{build_case_sql(attr)} AS {attr}" for attr in ("skipped", "term", "emotion")
    ]
    # Exploding a one-element array evaluates the expression once. A plain column would be inlined into
    # every filter on it, which adds more planning time than it takes to read the lists.
    return (
        lines.selectExpr(*cols, f"explode_outer(array({split_sql})) AS fields")
        .selectExpr(*cols, *entry_exprs, f"{build_case_sql('score')} AS number")
        .selectExpr(
            "*", f"explode_outer(array(IF(skipped, NULL, {_VALID_SCORE_SQL}))) AS score"
        )
        .selectExpr("*", f"{_STATUS_SQL} AS status")
        .selectExpr(
            *cols,
            "status",
            *[
                f"IF(status = 'entry', {c}, NULL) AS {c}"
                for c in ("term", "emotion", "score")
            ],
        )
    )


def load_entries(
    word_lists: Mapping[str, DataFrame], layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return ``(lexicon, line_no, term, emotion, score)`` for the lines that are valid entries."""
    return (
        parse_lines(word_lists, layouts)
        .filter("status = 'entry'")
        .drop("raw_line", "status")
    )


def load_emotion_lexicon(lines: DataFrame) -> DataFrame:
    """Load the emotion list's entries as ``(term, emotion, score)``. The score is the line's flag."""
    return load_entries({"emotion": lines}).select("term", "emotion", "score")


def load_hashtag_lexicon(lines: DataFrame) -> DataFrame:
    """Load the hashtag list's entries as ``(term, emotion, score)``, preserving ``#`` in terms."""
    return load_entries({"hashtag": lines}).select("term", "emotion", "score")


def load_phrase_lexicon(lines: DataFrame) -> DataFrame:
    """Load the phrase list's entries as ``(line_no, term, score)``, removing every ``#`` from terms."""
    return load_entries({"phrase": lines}).select("line_no", "term", "score")


def load_affect_lexicon(lines: DataFrame) -> DataFrame:
    """Load the affect list's entries as ``(line_no, term, score)``."""
    return load_entries({"affect": lines}).select("line_no", "term", "score")


def load_stopwords(lines: DataFrame) -> DataFrame:
    """Return the distinct comma-separated words from all lines as ``word``, without trimming or lowercasing."""
    return (
        lines.selectExpr("explode(split(raw_line, ',')) AS word")
        .filter("word <> ''")
        .distinct()
    )
