from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text

LEVELS = (
    MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}),
    MixtureLevel("source", {"small": 2}),
)


def collect_draws(docs, config, **options):
    mixed_df = mix_sources(docs, config, **options)
    return mixed_df.select(
        "doc_id", "epoch", "draw_order", "n_tokens", "source", "path"
    ).collect()


@pytest.mark.parametrize(
    "total, expected",
    [
        # "small" is 400 tokens short, so its sibling covers the shortfall.
        (1200, [200, 700, 300]),
        # All of "en" is exhausted, so only "de" can cover the shortfall.
        (4000, [200, 2000, 1800]),
        (10**6, [200, 2000, 10_000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [
        (["en", "small"], 100),
        (["en", None], 1000),
        (["de", "a"], 5000),
        (["xx", "a"], 70),
    ]
    leaf_sizes_df = spark.createDataFrame(leaves, "path array<string>, tokens long")
    budgets = compute_leaf_budgets(
        leaf_sizes_df, MixtureConfig(LEVELS, total_tokens=total, max_epochs=2)
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == {
        tuple(path): budget for (path, _), budget in zip(leaves, expected)
    }


def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(spark):
    rows = [
        (n, generate_text(n, 1 + n % 20), "en", "big" if n % 10 else "small")
        for n in range(600)
    ]
    config = MixtureConfig(LEVELS, total_tokens=1500, max_epochs=4)
    all_draws = collect_draws(
        make_documents_df(spark, rows),
        MixtureConfig(LEVELS, corpus_share=4, max_epochs=4),
    )
    remaining_budget = {"small": 1000, "big": 500}
    expected = set()
    for row in sorted(all_draws, key=lambda row: (row.epoch, row.draw_order)):
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= row.n_tokens
            expected.add(row)
    assert len(all_draws) == 4 * len(rows) and max(row.epoch for row in expected) == 2
    assert Counter(
        collect_draws(make_documents_df(spark, rows[::-1], partitions=7), config)
    ) == Counter(expected)
    reseeded_draws = collect_draws(make_documents_df(spark, rows), config, seed=1)
    assert {row.doc_id for row in reseeded_draws} != {row.doc_id for row in expected}


def test_samples_edge_case_rows_that_have_tokens(spark):
    draws = collect_draws(
        make_documents_df(spark, make_edge_case_rows()), MixtureConfig(LEVELS)
    )
    assert Counter(row.doc_id for row in draws) == Counter(
        [*range(903, 908), 906, 907, None]
    )
    assert {row.path for row in draws} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_draws(
            make_documents_df(spark, []), MixtureConfig(LEVELS), tokens=F.col("n_chars")
        )
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})


def test_production_mixture_matches_domain_weights(spark, data_dir):
    tokens_by_domain = defaultdict(int)
    for row in (
        queries.training_mixture(spark, f"{data_dir}/sf0.1").drop("text").collect()
    ):
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, "news": 0.25}, abs=0.01)
