"""Spellings of one customer, on made-up names."""

from __future__ import annotations

import re

from autoledger.jobs.dashboard import match_customers
from autoledger.operators.customer_match import matched_customers, more_common_names


def test_reordered_accented_and_mistyped_names_meet(spark):
    names = [
        ("Jürgen Vellney", 5), ("VELLNEY, Jurgen", 2), ("Jurgen Velney", 1), ("Jurgen Vellnye", 1),
        ("Łucja Merrster", 3), ("Lucja  Merrster ", 1),
        # Different people: another initial, another short first name, two letters apart.
        ("Mila P. Wexilton", 4), ("Mila B. Wexilton", 4), ("Mira P. Wexilton", 1), ("Mila P. Wexalten", 1),
        (None, 7), ("", 2), (" - ", 1),
    ]
    found = matched_customers(spark.createDataFrame(names, "customer_name string, purchases long"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Jürgen Vellney", "Jurgen Vellnye", 1, 9, "letter"),
        ("Jürgen Vellney", "Jurgen Velney", 1, 9, "letter"),
        ("Jürgen Vellney", "Jürgen Vellney", 5, 9, "words"),
        ("Jürgen Vellney", "VELLNEY, Jurgen", 2, 9, "words"),
        ("Łucja Merrster", "Lucja  Merrster", 1, 4, "words"),
        ("Łucja Merrster", "Łucja Merrster", 3, 4, "words"),
    ]


def test_no_names(spark):
    assert matched_customers(spark.createDataFrame([], "customer_name string, purchases long")).collect() == []


def test_customers_of_the_tables_with_several_spellings(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        rows = match_customers(spark, tables_dir).collect()
        assert len({r.spelling for r in rows}) == len(rows)
        assert {r.customer for r in rows} <= {r.spelling for r in rows}


def test_names_that_differ_in_a_digit_are_different_customers(spark):
    rows = [("Customer#000000012", 5), ("Customer#000000013", 1), ("Custmer#000000012", 1)]
    got = matched_customers(spark.createDataFrame(rows, "customer_name string, purchases long")).collect()
    assert {r.spelling for r in got} == {"Customer#000000012", "Custmer#000000012"}


def test_texts_of_names_are_shuffled_once_and_as_numbers(spark, capsys):
    names = spark.createDataFrame([(["jurgen", "velney"], 0), (["jurgen", "vellney"], 1)], "words array<string>, place long")
    near = more_common_names(names)
    near.explain("formatted")
    plan = capsys.readouterr().out
    shuffled = [part.split("\n")[1] for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part)]
    assert [re.sub(r"#\d+L?", "", columns) for columns in shuffled] == [
        "Input [2]: [words, place]", "Input [2]: [place, text]", "Input [2]: [place, max]"
    ]
    assert [tuple(r) for r in near.collect()] == [(0, 1)]
