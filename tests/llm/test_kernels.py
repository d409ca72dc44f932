"""The array algorithms that run inside tasks, against plain versions of them."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import chaining, packs, prefix_tree, viterbi
from dockledger.llm.arrays import to_code_points, split
from dockledger.llm.feistel import permute
from dockledger.llm.lexicon import Lexicon
from dockledger.llm.suffix_array import find_occurrences
from dockledger.llm.words import Words, between_spaces, letters
from tests.llm.support import edit_distance


def generate_random_text(
    chance: random.Random, alphabet: str, longest: int, shortest: int = 0
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(shortest, longest)))


@pytest.mark.parametrize("or_whole", [False, True])
def test_windows_have_equal_hashes_exactly_if_they_have_equal_words(or_whole):
    chance = random.Random(1)
    texts = [
        generate_random_text(chance, "aAéÉ\0😀\xa0 \t\n  ", 14) for _ in range(3_000)
    ]
    hashes = split(*Words(texts, between_spaces).windows(3, or_whole))

    pairs = set()
    for text, own in zip(texts, hashes, strict=True):
        words = tuple(re.findall(r"[^ \t\n]+", text.replace("A", "a")))
        windows = [words[n : n + 3] for n in range(len(words) - 2)]
        pairs |= {*zip(windows or [words] * bool(or_whole and words), own, strict=True)}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_a_key_of_every_document_burdens_its_own_shard_with_two_entries():
    keys, ids = np.full(1_000, 77), np.arange(1_000)
    shards = packs._pack_postings(keys, ids, shards=1_000_000, spare=5)
    sizes = [
        packs.unpack_entries(shards.slice(n, 1), "posting", 2).shape[1]
        for n in range(len(shards))
    ]
    assert shards["shard"][0] == pa.scalar(5, pa.int32()) and sizes == [998, 2]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1_000, 65_537])
def test_the_feistel_network_permutes_any_range(size):
    assert sorted(permute(np.arange(size), size, key=-9)) == list(range(size))


def test_keys_give_unrelated_orders():
    numbers = np.arange(10_000)
    orders = [numbers, *(permute(numbers, len(numbers), key) for key in (0, 1))]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05
    assert (
        permute(numbers[77:80], len(numbers), 1).tolist() == orders[2][77:80].tolist()
    )


@pytest.mark.parametrize("penalty", [0, 3, 40])
def test_viterbi_finds_a_best_labelling_of_each_sequence(penalty):
    chance = np.random.default_rng(2)
    lengths = np.array([0, 1, 700, 0, 64, 63, 5, 300, 0])
    scores = chance.integers(-6, 1, (3, lengths.sum())).astype(np.int16)
    labels = viterbi.viterbi_decode(scores, np.cumsum(lengths) - lengths, penalty)

    for own, chosen in zip(split(scores.T, lengths), split(labels, lengths)):
        best = np.zeros(3, int)
        for item in own:
            best = np.maximum(best, best.max() - penalty) + item
        switches = np.count_nonzero(np.diff(chosen))
        reached = own[np.arange(len(own)), chosen].sum() - penalty * switches
        assert reached == best.max()


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_the_prefix_tree_finds_exactly_the_similar_sets(monkeypatch, percent):
    monkeypatch.setattr(prefix_tree, "MEMBERSHIP_BYTES", 500)
    chance = random.Random(3)
    sets = [
        np.array(sorted(chance.sample(range(11), chance.randint(1, 10))))
        for _ in range(300)
    ]
    sizes = np.array([len(own) + chance.choice([0, 0, 1, 3]) for own in sets])

    tree = prefix_tree.PrefixTree(sets[:150], sizes[:150])
    found = [
        (one, other)
        for one, others in tree.similar(sets, sizes, percent)
        for other in others
    ]
    expected = [
        (one, other)
        for one, other in itertools.product(range(150), range(300))
        for overlap in [len({*sets[one]} & {*sets[other]})]
        if 100 * overlap >= percent * (sizes[one] + sizes[other] - overlap)
    ]
    assert sorted(found) == expected


def test_the_first_chain_is_the_best_one():
    def follows(before, after):
        return all(
            start + before.count <= later for start, later in zip(before[:2], after[:2])
        )

    def worth(chain):
        skipped = sum(
            sum(after[:2]) - sum(before[:2]) - 2 * (before.count + 2)
            for before, after in itertools.pairwise(chain)
        )
        return sum(match.count + 2 for match in chain) - chaining.GAP_COST * skipped

    chance = random.Random(4)
    for _ in range(60):
        drawn = {
            (*chance.choices(range(40), k=2), chance.randint(1, 6)) for _ in range(8)
        }
        matches = sorted(itertools.starmap(chaining.Match, drawn))
        subsets = (
            some for n in range(1, 9) for some in itertools.combinations(matches, n)
        )
        valid = [some for some in subsets if all(map(follows, some, some[1:]))]
        found = list(chaining.build_chains(matches, seed_words=3))
        assert worth(found[0]) == max(map(worth, valid))
        assert sorted(itertools.chain(*found)) == matches


def test_the_edit_distance_by_bits_equals_that_by_the_table():
    chance = random.Random(7)
    for _ in range(500):
        one = generate_random_text(chance, "abc", 30)
        other = generate_random_text(chance, "abc", 30)
        assert chaining.edit_distance(one, other) == edit_distance(one, other)


@pytest.mark.parametrize("identity", [0, 0.6, 0.8, 1])
def test_sources_that_are_not_aligned_have_no_outermost_passage(identity):
    chance = random.Random(8)
    rule = chaining.MatchConfig(15, identity, max_gap=5, seed_words=3)

    def stutter() -> chaining.HashedText:
        runs = (
            f"{chance.choice('abcd')} " * chance.choice([1, 2, 5, 9, 22])
            for _ in range(7)
        )
        words = Words(["".join(runs)], between_spaces)
        return chaining.HashedText(words.hashes, words.windows(rule.seed_words)[0])

    def outermost(found) -> list[tuple]:
        kept = []
        for row in sorted(
            (p.start, -p.end, p.edits, n, p) for n, own in found for p in own
        ):
            if not kept or row[1] < kept[-1][1]:
                kept.append(row)
        return kept

    sources = [chaining.SourceIndex(stutter(), rule) for _ in range(30)]
    spared = 0
    for text in (stutter() for _ in range(30)):
        every = [
            (n, list(source.passages_in(text))) for n, source in enumerate(sources)
        ]
        chosen = list(chaining.find_maximal_passages(text, sources))
        assert outermost(chosen) == outermost(every)
        spared += len({n for n, own in every if own} - dict(chosen).keys())
    assert spared > 50


def test_automata_find_exactly_the_terms_within_the_allowed_edits():
    chance = random.Random(5)
    terms = sorted(
        {generate_random_text(chance, "abç", 10, 1) for _ in range(60)} | {"ab" * 30}
    )
    texts = [generate_random_text(chance, "abçd", 11, 1) for _ in range(300)]
    texts += [*terms, "ab" * 31, "ab" * 500]
    near = Lexicon(terms).near(Words(texts, letters), np.arange(len(texts)))
    expected = [
        (word, term, edits)
        for (word, one), (term, other) in itertools.product(
            enumerate(texts), enumerate(terms)
        )
        if abs(len(one) - len(other)) <= 2
        if (edits := edit_distance(one, other))
        <= min(len(one) // 4, len(other) // 4, 2)
    ]
    assert sorted(zip(*near)) == expected and {edits for *_, edits in expected} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize(
    "alphabet", ["a", "ab\0", "abcdefghijklmnopqrstuvwxyz😀" + "a" * 200]
)
def test_the_suffix_array_finds_every_occurrence(alphabet):
    chance = random.Random(6)
    text = generate_random_text(chance, alphabet, 2_000, 2_000)
    drawn = {
        generate_random_text(chance, alphabet.strip("\0"), 19, 1) for _ in range(200)
    }
    patterns = sorted(drawn | {"z" * 5})
    found = find_occurrences(to_code_points(text), np.array(patterns))
    places = itertools.product(range(len(text)), range(len(patterns)))
    assert sorted(zip(*found)) == [
        (at, n) for at, n in places if text.startswith(patterns[n], at)
    ]
