import random

import pytest

from sluicebox.operators.batch_loading import (
    BatchLoader,
    find_batches_with_duplicate_keys,
)
from sluicebox.operators.conform import conform_to_schema
from sluicebox.sources import catalog
from sluicebox.spec import TableSpec
from tests.support import to_multiset, capture_metrics

SPEC = TableSpec.of("id bigint not null", "origin string", key="id")
EXISTING_ROWS = {0: "stored", 1: "stored"}


@pytest.fixture
def loader(spark, frame, work):
    table = catalog.initialize_table(
        frame(SPEC.ddl, EXISTING_ROWS.items()), work.table("things"), SPEC
    )
    return BatchLoader(spark, table, SPEC, work.path("journal"))


def make_batch_listing(frame, batch_names):
    schema = "batch_file string, file_count long, bytes long, committed boolean"
    return frame(schema, [(name, 1, 100, True) for name in batch_names])


@pytest.fixture
def plan(frame, loader):
    def plan_batches(batches):
        rows = [(name, key, name) for name, keys in batches.items() for key in keys]
        staged_df = conform_to_schema(
            frame(f"batch_file string, {SPEC.ddl}", rows), SPEC
        )
        return loader.plan(staged_df, make_batch_listing(frame, batches))

    return plan_batches


def assert_matches_sequential_load(loader, batches):
    expected_rows, expected_audit = dict(EXISTING_ROWS), []
    for name, keys in sorted(batches.items()):
        new_keys = [key for key in keys if key not in expected_rows]
        if None in keys:
            expected_audit.append((name, "invalid", len(keys), 0))
        elif len(new_keys) > len(set(new_keys)):
            expected_audit.append((name, "duplicate_key", len(keys), 0))
        else:
            expected_audit.append((name, "loaded", len(keys), len(new_keys)))
            expected_rows |= dict.fromkeys(new_keys, name)
    assert to_multiset(loader.audit().drop("cause")) == to_multiset(expected_audit)
    assert to_multiset(catalog.read_table(loader.spark, loader.table)) == to_multiset(
        expected_rows.items()
    )


def load(loader, run):
    loader.apply(run)
    loader.record(run)


@pytest.mark.parametrize("seed", range(2))
def test_random_batches_match_sequential_load(loader, plan, either_join, seed):
    rng = random.Random(seed)
    batches = {
        f"b{i:03}": rng.choices(
            [None, *range(i, i + 5)], [1, *[6] * 5], k=rng.randrange(5)
        )
        for i in range(200)
    }
    load(loader, plan(batches))
    assert_matches_sequential_load(loader, batches)


@pytest.mark.parametrize("opening", [[10], [9, 9, 10]], ids=["all load", "all fail"])
def test_chained_duplicate_keys_match_sequential_load(loader, plan, opening):
    batches = {"b10": opening} | {
        f"b{key + 1}": [key, key, key + 1] for key in range(10, 18)
    }
    load(loader, plan(batches))
    assert_matches_sequential_load(loader, batches)


@pytest.mark.parametrize("written", [[], [(5, "b")], [(5, "b"), (7, "b")]], ids=len)
def test_recovered_run_matches_uninterrupted_run(frame, loader, plan, written):
    # Replanning after key 5 is written would incorrectly accept batch "a" and insert key 6.
    batches = {"a": [5, 5, 6], "b": [5, 7]}
    plan(batches)
    catalog.append_rows(frame(SPEC.ddl, written), loader.table)
    assert loader.audit().isEmpty()

    loader.recover()
    assert to_multiset(
        loader.unrecorded(make_batch_listing(frame, "abc"))
    ) == to_multiset([("c", 1, 100)])
    load(loader, plan({"c": [7, 7, 8]}))
    assert_matches_sequential_load(loader, batches | {"c": [7, 7, 8]})
    assert to_multiset(loader.origins()) == to_multiset([(5, "b"), (7, "b"), (8, "c")])


def test_job_count_scales_logarithmically_with_failure_chain_length(spark, frame):
    def count_jobs(chain_length):
        rows = [(f"b{i:03}", key) for i in range(chain_length) for key in (i, i, i + 1)]
        with capture_metrics(spark) as metrics:
            rejected = to_multiset(
                find_batches_with_duplicate_keys(
                    frame("batch_file string, id long", rows), "id"
                )
            )
        assert rejected == to_multiset((f"b{i:03}", i) for i in range(chain_length))
        return metrics.jobs

    assert count_jobs(200) < 1.5 * count_jobs(20)
