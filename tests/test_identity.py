"""Test product identity groups and name similarity against brute-force implementations."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from pricegap.operators.components import connected_components
from pricegap.operators.identity import identity_groups, find_similar_names
from pricegap.sources.tables import OFFER_LOG, PRODUCTS
from tests.samples import make_offer
from tests.support import assert_same_rows, make_df, values


def test_connected_components_on_path_star_and_random_graphs():
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2300, leaf) for leaf in range(2000, 2300)] + [(5, 5), (7, None), (1, 0)]
    edges += [(rng.randint(3000, 3300), rng.randint(3000, 3300)) for _ in range(200)]

    component_by_node = {}
    for src, dst in edges:
        if dst is not None:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        values(connected_components(make_df("one bigint, other bigint", edges)))
        == expected
    )


def test_identity_groups_link_transitively_through_styles_without_products():
    styles = {1: "c", 2: "A ", 3: "a", 4: "None", 5: "none", 6: None, 7: "D", 8: "E"}
    listings = [
        ("A", "1"),
        ("b", "1"),
        ("B", "2"),
        ("C", "2"),
        ("NONE", "2"),
        ("None", "3"),
        ("D", "3"),
        ("D", ""),
        ("E", ""),
    ]
    products_df = make_df(
        PRODUCTS,
        [{"spu_id": spu_id, "style_id": style} for spu_id, style in styles.items()],
    )
    offers_df = make_df(
        OFFER_LOG,
        [
            make_offer(seq, style, "2026-05-24", goods_no=goods_no)
            for seq, (style, goods_no) in enumerate(listings)
        ],
    )
    assert values(identity_groups(products_df, offers_df)) == [
        *[(spu_id, 1, 3, 2) for spu_id in (1, 2, 3)],
        *[(spu_id, spu_id, 1, 0) for spu_id in (4, 5, 6)],
        *[(spu_id, spu_id, 1, 1) for spu_id in (7, 8)],
    ]


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(2, 5), Fraction(1)])
def test_similar_names_match_brute_force_jaccard_similarity(threshold):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(160)]
    names = [None, "", "?!", "Crème, RUNNER", "runner crème runner", "runner creme"] + [
        "Plain Tee"
    ] * 40
    for size in [*range(1, 30), 45, 63, 64, 65, 100]:
        base_tokens = rng.sample(vocabulary[: 20 + size], size)
        for _ in range(8):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 3))
            names.append(
                " ".join(
                    sampled_tokens
                    + rng.sample(vocabulary, rng.randint(0, 1 + size // 6))
                )
            )
    names += [
        " ".join(f"x{i}" for i in range(start, start + 20_000))
        for start in (0, 3529, 3530)
    ]

    token_sets = [set(re.findall(r"\w+", (name or "").lower())) for name in names]
    styles = [rng.choice([None, "", "ab", "AB ", "cd"]) for _ in names]
    style_keys = [(style or "").strip().upper() for style in styles]
    expected = [
        (
            a,
            b,
            len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]),
            style_keys[a] == style_keys[b] != "",
        )
        for a, b in combinations(range(len(names)), 2)
        if token_sets[a]
        and Fraction(
            len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
        )
        >= threshold
    ]
    rows = [
        {"spu_id": spu_id, "item_name": name, "style_id": styles[spu_id]}
        for spu_id, name in enumerate(names)
    ]
    assert_same_rows(
        find_similar_names(make_df(PRODUCTS, rows), threshold).collect(), expected
    )
