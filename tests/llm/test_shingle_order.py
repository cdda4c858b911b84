import random
from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm.shingle_order import _Hop, order_shingles_by_frequency
from tests.llm.corpus import documents


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_frequency_classes_match_global_counts_regardless_of_hop_count(spark, fan_out):
    rng = random.Random(0)
    texts = [
        rng.choices("abcdefghijklmnopqrstuvwxyz", [0.8**n for n in range(26)], k=30)
        for _ in range(150)
    ]
    shingle_sets = [set(zip(text, text[1:])) for text in texts]
    frequencies = Counter(
        shingle for doc_shingles in shingle_sets for shingle in doc_shingles
    )
    docs_df = documents(spark, enumerate([*map(" ".join, texts), ""])).selectExpr(
        "doc_id AS node", "text"
    )
    rows_by_node = {
        row.node: row
        for row in order_shingles_by_frequency(docs_df, 2, 1, 200, fan_out).collect()
    }
    for node, doc_shingles in enumerate([*shingle_sets, set()]):
        frequency_classes = [
            sort_key >> 57
            for segment in rows_by_node[node].segments
            for sort_key in segment.shingles
        ]
        expected = sorted(
            frequencies[shingle].bit_length() - 1
            for shingle in doc_shingles
            if frequencies[shingle] > 1
        )
        assert (rows_by_node[node].size, frequency_classes) == (
            len(doc_shingles),
            expected,
        )


@pytest.mark.parametrize("number", [1, 2, 3])
def test_each_hop_bounds_task_fan_out_and_fan_in(number):
    hop = _Hop(range_bits=9, n_hops=3, number=number)
    routed_bits = 3 * (number - 1)
    fan_in_counts = Counter()
    short_hashes = np.arange(512) << 32
    for sender in range(512):
        sender_hashes = short_hashes[
            short_hashes >> (41 - routed_bits) == sender % (1 << routed_bits)
        ]
        receivers = hop.send(sender, sender_hashes, np.ones(len(sender_hashes)))[
            "receiver"
        ].to_pylist()
        assert len(receivers) == 8
        fan_in_counts.update(receivers)
    assert fan_in_counts == dict.fromkeys(range(512), 8)
