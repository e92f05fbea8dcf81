"""Test that hard checks raise, warnings are only logged, and every failure is reported."""

import pytest

from showlens.operators import checks, gates, selection
from showlens.operators.checks import ValidationError
from showlens.operators.facts import episode_facts, add_series_id
from showlens.plans.quarantine import quarantine_bad_facts
from showlens.plans.validation import check_catalog
from showlens.queries.quality import namesake_audit
from tests.catalogs import make_person, make_simple_series
from tests.comparison import assert_rows_equal

CLEAN_TABLES = make_simple_series()


def with_first_episode_rating(rating, votes):
    return CLEAN_TABLES | {
        "title_ratings": [("tt101", rating, votes), *CLEAN_TABLES["title_ratings"][1:]]
    }


def duplicate_first_episode(tables):
    table_names = ("title_episode", "title_ratings")
    return tables | {name: tables[name] + tables[name][:1] for name in table_names}


def run_fact_gate(inputs, **options):
    requests = inputs.series_requests
    series = selection.get_requested_series(inputs.title_basics, requests)
    episodes = selection.get_requested_episodes(inputs.title_episode, series, requests)
    facts = episode_facts(episodes, inputs.title_ratings)
    return gates.evaluate_fact_gate(
        requests,
        series,
        gates.compute_series_quality_counts(episodes, facts, **options),
    )


def run_crew_gate(inputs):
    credits = add_series_id(inputs.episode_credits(), inputs.title_episode)
    return gates.evaluate_crew_gate(inputs.title_episode, credits, inputs.name_basics)


@pytest.mark.parametrize(("rating", "votes"), [(1.0, 5000), (10.0, None), (None, 1000)])
def test_boundary_values_and_nulls_pass_without_a_warning(
    make_inputs, caplog, rating, votes
):
    inputs = make_inputs(**with_first_episode_rating(rating, votes))
    gates.enforce_fact_gate(run_fact_gate(inputs))
    gates.log_low_vote_warnings(gates.low_vote_warnings(inputs.facts()))
    assert not caplog.messages


@pytest.mark.parametrize(
    ("tables", "failures"),
    [
        (with_first_episode_rating(11.0, 5000), "rating_range: 1 row(s)"),
        (with_first_episode_rating(8.0, -1), "positive_votes: 1 row(s)"),
        (
            duplicate_first_episode(CLEAN_TABLES),
            "unique_episodes: 9 rows for 6 distinct episodes",
        ),
        (CLEAN_TABLES | {"title_basics": []}, "cardinality: no series"),
        (
            CLEAN_TABLES | {"title_basics": CLEAN_TABLES["title_basics"] * 2},
            "cardinality: several title rows",
        ),
        (
            CLEAN_TABLES | {"series_requests": [("tt1", 1999)]},
            "cardinality: no episodes",
        ),
        (CLEAN_TABLES | {"title_ratings": []}, "cardinality: no ratings"),
        (
            duplicate_first_episode(with_first_episode_rating(0.9, 0)),
            "rating_range: 4 row(s); unique_episodes: 9 rows for 6 distinct episodes; "
            "positive_votes: 4 row(s)",
        ),
    ],
)
def test_failed_series_raises_one_error_listing_all_failures(
    make_inputs, tables, failures
):
    with pytest.raises(ValidationError) as exc_info:
        gates.enforce_fact_gate(run_fact_gate(make_inputs(**tables)))
    assert str(exc_info.value) == f"1 series failed validation\n  tt1: {failures}"


def test_truncated_error_message_counts_all_failed_series(make_inputs):
    inputs = make_inputs(series_requests=[(f"tt{i}", 2004) for i in range(25)])
    with pytest.raises(
        ValidationError, match="(?s)^25 series failed.*and 15 more$"
    ) as exc_info:
        gates.enforce_fact_gate(run_fact_gate(inputs))
    assert exc_info.value.failures.count() == 25


def test_low_votes_warn_but_do_not_fail(make_inputs, caplog):
    inputs = make_inputs(**CLEAN_TABLES)
    gates.enforce_fact_gate(run_fact_gate(inputs, low_votes=5200))
    gates.log_low_vote_warnings(gates.low_vote_warnings(inputs.facts(), 5200))
    assert caplog.messages == [
        "2 episode(s) have suspiciously few votes\n"
        "  tt101 (season 1, episode 1): 5000 votes\n"
        "  tt102 (season 1, episode 2): 5100 votes"
    ]


def test_crew_gate_passes_when_every_person_has_a_name_record(make_inputs):
    gates.enforce_crew_gate(run_crew_gate(make_inputs(**CLEAN_TABLES)))


def test_crew_gate_counts_people_not_credits(make_inputs):
    inputs = make_inputs(
        **CLEAN_TABLES | {"name_basics": CLEAN_TABLES["name_basics"][:2]}
    )
    with pytest.raises(ValidationError, match=r"tt1: credits_resolve: 1 person\(s\)"):
        gates.enforce_crew_gate(run_crew_gate(inputs))


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        (
            with_first_episode_rating(11.0, 5) | {"name_basics": []},
            "credits_resolve: 3 person(s) without a name record; rating_range: 1 row(s)",
        ),
        (
            duplicate_first_episode(CLEAN_TABLES),
            "unique_episodes: 9 rows for 6 distinct episodes",
        ),
        (CLEAN_TABLES | {"title_basics": []}, "cardinality: no rows in series"),
        (
            CLEAN_TABLES | {"title_ratings": []},
            "cardinality: no rows in ratings, facts",
        ),
    ],
)
def test_catalog_checks_describe_every_hard_failure(make_inputs, tables, message):
    with pytest.raises(ValidationError) as exc_info:
        checks.enforce_checks(check_catalog(make_inputs(**tables)))
    assert str(exc_info.value) == message


def test_catalog_warnings_are_only_logged(make_inputs, caplog):
    checks.enforce_checks(
        checks.check_facts(make_inputs(**with_first_episode_rating(8.0, 999)).facts())
    )
    assert caplog.messages == ["low_votes: 1 row(s)"]


def test_quarantined_and_clean_row_counts_sum_to_input_count(make_inputs, warehouse):
    facts = make_inputs(
        **duplicate_first_episode(with_first_episode_rating(11.0, 5000))
    ).facts()
    quarantined = quarantine_bad_facts(facts, warehouse)
    expected = [("tt101", 4, "rating_range,unique_episodes")]
    assert_rows_equal(quarantined.select("episode_id", "copies", "reasons"), expected)
    clean_facts = warehouse.table("clean_facts").read()
    assert clean_facts.count() + 4 == facts.count()
    checks.enforce_checks(checks.check_facts(clean_facts))


def test_namesake_audit_normalizes_case_whitespace_and_unicode(spark, make_inputs):
    names = ["Åsa Li", " Åsa  LI", "Åsa Li", "Asa Li", None, None, "Ｂo", "bo"]
    inputs = make_inputs(
        name_basics=[make_person(str(i), name) for i, name in enumerate(names)],
        title_episode=[("e1", "s", 1, 1), ("e2", "s", 1, 2), ("e2", "s", 1, 2)],
        title_crew=[("e1", "0", "0,1,2,3,4,5,6,7,8"), ("e2", "7", "1,1")],
    )
    actual = namesake_audit(spark, inputs.folder.path).drop(
        "series_id", "role", "person_name"
    )
    groups = [("0", "0", 3, True, 1), ("1", "0", 3, False, 2), ("2", "0", 3, True, 1)]
    pairs = [(id_, "4", 2, True, 1) for id_ in "45"] + [
        (id_, "6", 2, False, 1) for id_ in "67"
    ]
    assert_rows_equal(actual, groups + pairs)
