"""Tests comparing column functions with their plain Python equivalents."""

import json
import sys
from datetime import date

from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from fleetsnap.functions import dates, descriptors, paths, text
from fleetsnap.functions.statuses import bucket_of
from tests.support import at, compact


def evaluate_expression(spark, expression, values, value_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {value_type}")
    return [row[1] for row in sorted(df.select("n", expression(col("x"))).collect())]


def splice(original, place, n_removed, added):
    place %= len(original) + 1
    return original[:place] + added + original[place + n_removed :]


json_strings = st.builds(
    str.__add__,
    st.sampled_from(["", "", "s3", "dbfs:/", "\\uD83D"]),
    st.text('ab "\\/{}[]:,\t\né😀\u2028', max_size=6),
)
values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | json_strings,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(json_strings, children, max_size=2),
    max_leaves=4,
)
json_objects = st.dictionaries(json_strings, values, max_size=3)
written = st.builds(compact, json_objects) | st.builds(
    json.dumps, json_objects, indent=st.none() | st.just(2)
)
# Simulate corruption by deleting, inserting or replacing a character in valid JSON.
damaged = st.builds(
    splice,
    st.builds(compact, json_objects).filter(lambda raw_json: "uD83D" not in raw_json),
    st.integers(-1, 40),
    st.integers(0, 1),
    st.sampled_from(["", "}", "]", ",", '"', "\n", "x"]),
)


def parse_json_object(raw_json):
    try:
        parsed = json.loads(raw_json)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) and parsed else None


def has_distinct_keys(raw_json):
    duplicate_flags = []
    if parse_json_object(raw_json):
        json.loads(
            raw_json,
            object_pairs_hook=lambda pairs: duplicate_flags.append(
                len(dict(pairs)) < len(pairs)
            ),
        )
    return not any(duplicate_flags)


@hypothesis_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(written | damaged.filter(has_distinct_keys), min_size=80, max_size=80))
def test_descriptor_parsing_matches_json_module(spark, texts):
    def extract_descriptor_fields(column):
        extractors = (
            lit,
            descriptors.kind_of,
            descriptors.value_json,
            descriptors.uri_of,
        )
        return transform(
            array(descriptors.canonical(column)),
            lambda d: array(*(extract(d) for extract in extractors)),
        )[0]

    for raw_json, actual in zip(
        texts, evaluate_expression(spark, extract_descriptor_fields, texts)
    ):
        expected = [None] * 4
        if parsed := parse_json_object(raw_json):
            kind, value = next(iter(parsed.items()))
            is_file = isinstance(value, str) and value.startswith(
                descriptors.FILE_PREFIXES
            )
            expected = [
                compact(parsed),
                kind,
                compact(value),
                value if is_file else None,
            ]
        assert actual == expected, raw_json


def test_long_descriptors_are_parsed_without_truncation(spark):
    uri = "s3://" + 'long "name" ' * 20_000
    long_descriptor = compact({"maven": {"exclusions": ["g:a"] * 20_000}})
    assert evaluate_expression(
        spark,
        lambda x: descriptors.uri_of(descriptors.canonical(x)),
        [compact({"jar": uri})],
    ) == [uri]
    assert evaluate_expression(
        spark, descriptors.canonical, [long_descriptor, long_descriptor[:-1]]
    ) == [long_descriptor, None]


def test_strip_matches_python_whitespace_handling(spark):
    characters = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    characters += list("\x00\x1b\u200b\ufeff\u180e")
    samples = [f"{c}a{c}b{c}{c}" for c in characters]
    assert evaluate_expression(spark, text.strip, samples) == [
        sample.strip() for sample in samples
    ]
    assert evaluate_expression(spark, text.strip_end, samples) == [
        sample.rstrip() for sample in samples
    ]


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "\uff12024-02-29",
    ]
    assert (
        evaluate_expression(spark, dates.parse_day, date_strings)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_utc_day_rolls_over_at_utc_midnight(spark):
    days = evaluate_expression(
        spark, dates.utc_day, [at(-0.000001), at(0), at(86_399.999999)], "timestamp"
    )
    assert days == [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 1)]


def test_status_matching_ignores_case_but_not_whitespace(spark):
    statuses = ["PENDING", "Installed", "failed", "FAILED ", "SKIPPED", None]
    assert evaluate_expression(spark, bucket_of, statuses) == [
        "pending",
        "installed",
        "failed",
        "other",
        "other",
        "other",
    ]


def test_is_manifest_requires_date_directory_and_matching_cluster_name(spark):
    relative_paths = [
        "a.b/2024-03-01/a.b.json",
        "a.b/2024-03-01/axb.json",
        "a/keep/a.json",
        "a/2024-03-01/x/a.json",
        "a.json",
    ]
    actual = evaluate_expression(
        spark,
        lambda x: paths.parse_path_columns("/r (1)", x)["is_manifest"],
        [f"/r (1)/{p}" for p in relative_paths],
    )
    assert actual == [True, False, False, False, False]
