"""Tests that cleaning avoids redundant computation and that its fast paths do not change results."""

from tests.support import get_final_plan, collect_sorted_rows
from tillhouse.frames import create_local_df
from tillhouse.functions.text import replace_missing_with_null, title_label
from tillhouse.operators.sieve import flag_bloom_matches


def test_bloom_filter_hashes_each_key_once(spark):
    matched_df = flag_bloom_matches(
        spark.range(100), spark.range(5), "id", "found"
    ).filter("found")
    assert get_final_plan(matched_df).count("xxhash64") == 2
    assert collect_sorted_rows(matched_df) == [(number, True) for number in range(5)]


def test_title_case_is_identical_for_padded_and_unpadded_names(spark):
    letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.isupper() or letter.islower()
    ]
    names = [name for letter in letters for name in (f"{letter}b-Cd", f"Ab C{letter}")]
    df = create_local_df(
        spark, [(name, f" {name}") for name in names], "bare string, padded string"
    )
    assert df.filter(title_label("bare") != title_label("padded")).collect() == []


def test_max_missing_token_length_is_measured_in_bytes(spark):
    df = create_local_df(spark, [("néant",), ("néants",), ("-",)], "text string")
    assert replace_missing_with_null(df, ["-", "néant"]).collect() == [
        (None,),
        ("néants",),
        (None,),
    ]
