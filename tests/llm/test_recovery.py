"""Tests that results are unchanged after shuffle output is lost, as in an executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import (
    replace_words,
    create_corpus_df,
    prose,
    collect_sorted_rows,
)
from tierhouse.llm import mixing
from tierhouse.llm.exact import find_copies
from tierhouse.llm.lines import remove_repeated_lines
from tierhouse.llm.minhash import find_near_copies
from tierhouse.llm.passages import remove_repeated_passages
from tierhouse.llm.personal_data import sanitise
from tierhouse.llm.suffixes import remove_repeated_bytes

# Groups of exact and near duplicates, each with a synthetic email address.
CORPUS = {
    n: f"{replace_words(prose(n % 9, 120), n % 4)}\nuser{n % 9}@example.com"
    for n in range(90)
}


def even_mix(docs: DataFrame) -> DataFrame:
    sizes_df = mixing.document_sizes(docs)
    return mixing.fair_queue(
        sizes_df, mixing.source_targets(sizes_df, mixing.cycled_weights(sizes_df, [1]))
    )


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's map output once. Yield the IDs of the affected shuffles."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    lost_shuffle_ids, stop_event = set(), Event()

    def drop_shuffle_outputs(min_shuffle_id: int) -> None:
        while not stop_event.wait(0.005):
            statuses = tracker.shuffleStatuses()
            for shuffle_id in (
                set(map(int, statuses.keys().mkString(" ").split())) - lost_shuffle_ids
            ):
                if (
                    shuffle_id < min_shuffle_id
                    or (status := statuses.get(shuffle_id)).isEmpty()
                ):
                    continue
                if status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor(jvm_context.env().executorId())
                    tracker.incrementEpoch()
                    lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, jvm_context.newShuffleId())
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "operator",
    [
        find_copies,
        find_near_copies,
        remove_repeated_lines,
        remove_repeated_passages,
        remove_repeated_bytes,
        sanitise,
        even_mix,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, operator):
    docs = create_corpus_df(
        spark, CORPUS, source=["web" if n % 5 else "books" for n in CORPUS]
    )
    expected = collect_sorted_rows(operator(docs))
    with losing_shuffles(spark) as lost_shuffle_ids:
        actual = collect_sorted_rows(operator(docs))
    assert lost_shuffle_ids and actual == expected
