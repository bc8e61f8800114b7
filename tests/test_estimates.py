"""Validate approximate and similarity search queries against exact counts and brute-force results."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import regex

from boardsift.catalog import QUERIES
from boardsift.functions.terms import with_matched_terms
from boardsift.market import reworded
from boardsift.statements import load_sql_statements
from tests.support import (
    connect_duckdb,
    record,
    collect_sorted,
    table,
    values,
    write_tables,
)

STATEMENTS = load_sql_statements()


def latest_postings(data_dir: str) -> list[tuple]:
    """Return the ID, company and description of each latest posting with a company, ordered by first-seen date."""
    return connect_duckdb(data_dir).sql(f"""
        SELECT job_id, company, descriptions
        FROM ({STATEMENTS["latest_postings"]}) JOIN ({STATEMENTS["online_spans"]}) USING (job_id)
        WHERE company IS NOT NULL ORDER BY first_date, job_id
    """).fetchall()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0


def test_approx_distinct_counts_are_within_five_percent(spark, mixed_tables):
    exact = connect_duckdb(mixed_tables).sql("""
        WITH seen AS (
            SELECT DISTINCT run_date, unnest([keyword, NULL]) AS keyword, job_id
            FROM past_postings WHERE job_id IS NOT NULL
        )
        SELECT run.run_date, run.keyword,
            count(DISTINCT job_id) FILTER (seen.run_date = run.run_date),
            count(DISTINCT job_id) FILTER (seen.run_date >= run.run_date - 6),
            count(DISTINCT job_id)
        FROM (SELECT DISTINCT run_date, keyword FROM seen) AS run
        JOIN seen ON seen.keyword IS NOT DISTINCT FROM run.keyword AND seen.run_date <= run.run_date
        GROUP BY ALL ORDER BY 1, 2 NULLS FIRST
    """).fetchall()
    for actual, expected in zip(
        collect_sorted(QUERIES["approx_distinct_postings"](spark, mixed_tables)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[2:], expected[2:])
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, mixed_tables):
    exact = connect_duckdb(mixed_tables).sql("""
        SELECT run_date, kind, metric, list(amount ORDER BY amount)
        FROM (
            SELECT run_date, kind, strlen(html) AS html_bytes,
                floor((epoch_us(stored_at) - epoch_us(captured_at)) / 1000)::BIGINT AS delay_ms
            FROM captures WHERE kind IN ('search', 'detail')
        ) UNPIVOT (amount FOR metric IN (html_bytes, delay_ms))
        GROUP BY ALL ORDER BY 1, 2, 3
    """).fetchall()
    actual = collect_sorted(QUERIES["approx_capture_quantiles"](spark, mixed_tables))
    for (*group, n_values, p50, p95, p99, max_value), (*expected_group, amounts) in zip(
        actual, exact, strict=True
    ):
        assert (group, n_values, max_value) == (
            expected_group,
            len(amounts),
            amounts[-1],
        )
        for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - quantile * n_values) for rank in ranks)
                <= 0.002 * n_values + 1
            )


def test_frequent_titles_are_found_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    counts = {"head cook": 9000, "ingénieur": 300, "nearly": 239}
    titles = [
        variant
        for title, n in counts.items()
        for variant in [title, f" {title.upper()}\n"] * (n // 2)
    ]
    titles += [f"rare {n}" for n in range(60_000 - len(titles))] + [
        None,
        "",
        " \t",
    ] * 5000
    random.Random(0).shuffle(titles)
    data_dir = write_tables(
        tmp_path, past_postings=[record("1", job_title=title) for title in titles]
    )
    actual = dict(collect_sorted(QUERIES["frequent_job_titles"](spark, data_dir)))
    assert set(actual) == {"head cook", "ingénieur"}
    assert all(abs(n_rows - counts[title]) <= 60 for title, n_rows in actual.items())


def check_reworded(spark, data_dir: str) -> None:
    originals = defaultdict(dict)
    seen_by_company = defaultdict(list)
    for job_id, company, text in latest_postings(data_dir):
        tokens = set(regex.findall(r"[\p{L}\p{Nd}]+", text.lower()))
        for other_id, other_text, other_tokens in seen_by_company[company]:
            if other_text != text and jaccard(tokens, other_tokens) >= 0.8:
                originals[job_id][other_id] = jaccard(tokens, other_tokens)
        seen_by_company[company].append((job_id, text, tokens))

    actual = collect_sorted(QUERIES["reworded_reposts"](spark, data_dir))
    assert (
        len({job_id for job_id, _, _ in actual})
        == len(actual)
        >= 0.98 * len(originals)
        > 0
    )
    assert all(
        originals[job_id][original_id] == similarity
        for job_id, original_id, similarity in actual
    )


def test_reworded_reposts_match_brute_force(spark, mixed_tables):
    check_reworded(spark, mixed_tables)


def test_reworded_reposts_at_threshold_and_in_skewed_buckets(spark, tmp_path):
    def make_text(*segments: tuple[str, int]) -> str:
        return " ".join(
            f"{prefix}w{n}" for prefix, size in segments for n in range(size)
        )

    rng = random.Random(0)
    common = make_text(("common", 60))
    texts = {
        "at the threshold": [
            make_text((f"pair{n // 2}", 40), (f"own{n}", 5)) for n in range(200)
        ],
        "just below it": [
            make_text((f"pair{n // 2}", 39), (f"own{n}", 5)) for n in range(40)
        ],
        "one template": [
            f"{common} {make_text((f'own{n % 150}', 10))} {n // 150}"
            for n in range(300)
        ],
        "few words": [
            f"{common} {' '.join(rng.sample(make_text(('w', 80)).split(), 14))}"
            for _ in range(200)
        ],
        "all alike": [f"{common} {n}" for n in range(100)],
        "back and forth": [common, f"{common} more", common, common.upper(), "", "?"],
    }
    records = [
        record(f"{company} {n:03d}", n // 50, company=company, descriptions=description)
        for company, descriptions in texts.items()
        for n, description in enumerate(descriptions)
    ]
    check_reworded(spark, write_tables(tmp_path, past_postings=records))


def test_comparison_count_scales_near_linearly_for_templated_texts(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    original_compare = reworded._compare
    comparisons = defaultdict(int)

    def compare_spy(candidates, texts):
        comparisons[size] += (
            candidates.filter("original < before")
            .select("text", "original")
            .distinct()
            .count()
        )
        return original_compare(candidates, texts)

    monkeypatch.setattr(reworded, "_compare", compare_spy)
    template = [f"t{n}" for n in range(60)]
    vocabulary = [f"p{n}" for n in range(140)]
    for size in (400, 1600):
        samples = [rng.sample(vocabulary, 20) for _ in range(size - 60)]
        samples += [
            tokens[:12] + rng.sample(sorted(set(vocabulary) - set(tokens)), 8)
            for tokens in samples[-60:]
        ]
        records = [
            record(f"{n:04d}", descriptions=" ".join(template + tokens))
            for n, tokens in enumerate(samples)
        ]
        check_reworded(spark, write_tables(tmp_path / str(size), past_postings=records))
    assert (
        comparisons[400] < 50 * 400 and comparisons[1600] < 6 * comparisons[400]
    ), comparisons


def make_template_records(size: int) -> list[dict]:
    """Build records from one template; the last 60 each match an earlier record just above the similarity threshold."""
    rng = random.Random(0)
    template = [f"t{n}" for n in range(60)]
    vocabulary = [f"p{n}" for n in range(140)]
    samples = [rng.sample(vocabulary, 20) for _ in range(size - 60)]
    samples += [
        tokens[:12] + rng.sample(sorted(set(vocabulary) - set(tokens)), 8)
        for tokens in samples[-60:]
    ]
    return [
        record(f"{n:04d}", descriptions=" ".join(template + tokens))
        for n, tokens in enumerate(samples)
    ]


def test_dissimilar_candidates_are_pruned_before_shuffling_tokens(
    spark, tmp_path, monkeypatch
):
    original_compare = reworded._compare
    pair_counts = []

    def compare_spy(candidates, texts):
        pair_counts.append(candidates.select("text", "original").distinct().count())
        return original_compare(candidates, texts)

    monkeypatch.setattr(reworded, "_compare", compare_spy)
    check_reworded(
        spark, write_tables(tmp_path, past_postings=make_template_records(300))
    )
    assert sum(pair_counts) < 300


def test_reworded_reposts_are_found_when_skewed_buckets_are_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reworded, "CROWD_ROWS", 4)
    monkeypatch.setattr(reworded, "TRIES", (1, 1, 999))
    check_reworded(
        spark, write_tables(tmp_path, past_postings=make_template_records(300))
    )


def test_long_watch_list_is_matched_in_multiple_passes(spark):
    watch_terms = table(spark, "watch_terms", [{"term": f"<{n}>"} for n in range(30)])
    postings = table(
        spark,
        "past_postings",
        [
            record("1", descriptions="<3><17><29><30><3>"),
            record("2", descriptions=None),
        ],
    )
    assert values(
        with_matched_terms(postings, "descriptions", watch_terms, terms_per_pass=8),
        "terms",
    ) == [[], ["<17>", "<29>", "<3>"]]


def check_similarity_ratio(spark, data_dir: str) -> float:
    """Validate the `similar_postings` query and return the ratio of its total similarity to the brute-force optimum."""
    terms = (
        connect_duckdb(data_dir)
        .sql("SELECT term FROM watch_terms WHERE topic IN ('skill', 'tool')")
        .fetchall()
    )
    postings = {
        job_id: (company, {term for (term,) in terms if term in text})
        for job_id, company, text in latest_postings(data_dir)
    }
    matches = defaultdict(list)
    for job_id, match_no, other_id, similarity in collect_sorted(
        QUERIES["similar_postings"](spark, data_dir)
    ):
        matches[job_id].append((-similarity, other_id))
        assert match_no == len(matches[job_id]) and job_id in postings

    actual_total = optimal_total = 0.0
    for job_id, (company, skills) in postings.items():
        candidates = {
            (-jaccard(skills, other_skills), other_id)
            for other_id, (other_company, other_skills) in postings.items()
            if other_company != company and skills & other_skills
        }
        assert matches[job_id] == sorted(candidates.intersection(matches[job_id]))
        assert len(matches[job_id]) == min(5, len(candidates))
        actual_total += sum(score for score, _ in matches[job_id])
        optimal_total += sum(score for score, _ in sorted(candidates)[:5])
    return actual_total / optimal_total


def test_similar_postings_are_optimal_for_small_skill_sets(spark, mixed_tables):
    assert check_similarity_ratio(spark, mixed_tables) == 1


def test_similar_postings_with_many_skills_and_one_dominant_company(spark, tmp_path):
    rng = random.Random(0)
    terms = [f"<{n}>" for n in range(100)]
    records = [
        record(
            str(n),
            company=rng.choice(["Giant", "Giant", f"Firm {n % 9}", None]),
            descriptions="".join(rng.sample(terms, rng.choice([0, 2, 9, 12, 20, 40]))),
        )
        for n in range(400)
    ]
    watch_terms = [{"term": term, "topic": "tool"} for term in terms]
    assert (
        check_similarity_ratio(
            spark,
            write_tables(tmp_path, past_postings=records, watch_terms=watch_terms),
        )
        == 1
    )


def test_similar_postings_are_optimal_for_thousands_of_overlapping_skill_sets(
    spark, tmp_path
):
    rng = random.Random(1)
    terms = [f"<{n}>" for n in range(40)]
    samples = [rng.sample(terms, rng.choice([4, 7, 8, 9, 12, 20])) for _ in range(2000)]
    samples += [skills[1:] + [rng.choice(terms)] for skills in samples[:200]]
    records = [
        record(
            str(n),
            company=rng.choice(["Giant", f"Firm {n % 50}"]),
            descriptions="".join(skills),
        )
        for n, skills in enumerate(samples)
    ]
    watch_terms = [{"term": term, "topic": "tool"} for term in terms]
    assert (
        check_similarity_ratio(
            spark,
            write_tables(tmp_path, past_postings=records, watch_terms=watch_terms),
        )
        == 1
    )
