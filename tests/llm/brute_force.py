"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from linksieve.llm import licence_rules

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_repeated_spans(documents, size=13):
    """Map each doc_id to its original word count and the words left after removing spans seen in earlier documents."""
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        words = split_words(text)
        ngrams = word_ngrams(words, size)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(size)
        }
        results[doc_id] = len(words), [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(ngrams)
    return results


def jaccard_similar_pairs(documents, threshold=0.75, size=5):
    """Return each document's shingle set and the Jaccard similarity of each pair at or above the threshold."""
    shingles = {}
    inverted_index = defaultdict(list)
    similarities = {}
    for doc_id, text in sorted(documents):
        words = split_words((text or "").translate(_LOWER))
        shingles[doc_id] = (
            set(word_ngrams(words, min(size, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingles[left] & shingles[right])
        if (
            similarity := Fraction(
                overlap, len(shingles[left]) + len(shingles[right]) - overlap
            )
        ) >= Fraction(str(threshold)):
            similarities[left, right] = float(similarity)
    return shingles, similarities


def jaccard_components(documents, threshold=0.75):
    shingles, similar_pairs = jaccard_similar_pairs(documents, threshold)
    parents = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for pair in similar_pairs:
        min_root, max_root = sorted(map(find_root, pair))
        parents[max_root] = min_root
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": find_root(doc_id),
        }
        for doc_id in shingles
    ]


def contamination(documents, items, size=13):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    inverted_index = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(
            words := tokenize(text), max(min(size, len(words)), 1)
        ):
            inverted_index[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = set(map(len, inverted_index))
    rows = []
    for doc_id, text in documents:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for start, ngram in (
            pair
            for length in ngram_sizes
            for pair in enumerate(word_ngrams(words, length))
        ):
            if ngram in inverted_index:
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= inverted_index[ngram]
        row = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "hit_words": sorted(hit_positions),
        }
        row |= {
            "item_ids": sorted(item_ids),
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(sorted(item_ids))),
        }
        rows.append(
            row
            | {
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words)
            }
        )
    return rows


def top_k_inner_products(vectors, query_ids, k):
    """Map each query id to the (id, score) of its top k vectors by inner product, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_indices = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        results[query_id] = list(
            zip(ids[top_indices].tolist(), scores[top_indices].tolist())
        )
    return results


def detect_licences(sentences):
    """Return the sentence identifiers, licences and licence category detected in a list of sentences."""

    def to_re_template(name):
        return name.replace("$1", r"\g<1>")

    identifiers = []
    for sentence in sentences:
        normalized = " ".join(
            re.findall(
                r"(?:[^\W_]|(?<=\d)\.(?=\d))+",
                sentence.lower().replace("licence", "license"),
            )
        )
        matches = (
            (name, re.search(rf"\b{pattern}", normalized))
            for name, pattern in licence_rules.SENTENCE_PATTERNS
        )
        hits, masked = [
            (0, match.expand(to_re_template(name))) for name, match in matches if match
        ][:1], normalized
        for name, pattern, context in () if hits else licence_rules.CLAUSE_PATTERNS:
            while re.search(rf"\b{context}", normalized) and (
                match := re.search(rf"\b{pattern}", masked)
            ):
                hits.append((match.start(), match.expand(to_re_template(name))))
                masked = (
                    masked[: match.start()]
                    + "<" * len(match[0])
                    + masked[match.end() :]
                )
        has_legal_term = any(
            term in sentence.lower() for term in licence_rules.LEGAL_TERMS
        )
        identifiers += (
            dict.fromkeys(name for _, name in sorted(hits))
            or ["unknown"] * has_legal_term
        )

    licences = set()
    sequence = "".join(f"{name} " for name in identifiers)
    for rules in (licence_rules.RULES, licence_rules.FALLBACK_RULES):
        for licence, pattern in () if licences else rules:
            while match := re.search(rf"(?<!\S){pattern}", sequence):
                licences.add(match.expand(to_re_template(licence)))
                sequence = f"{sequence[: match.start()]}used {sequence[match.end() :]}"
    category_patterns = {
        name: pattern for name, pattern in licence_rules.CATEGORIES.items() if pattern
    }
    categories = [
        name
        for name, pattern in category_patterns.items()
        if any(re.search(pattern, licence_id) for licence_id in licences)
    ]
    category = (*categories, "unknown" if identifiers else "none")[0]
    return {
        "sentence_ids": identifiers,
        "licences": sorted(licences),
        "licence_category": category,
    }


def pack_bins(demands, capacity):
    """Assign each demand to a bin by weighted dot product, using fractions so that ties are exact."""
    residual = [list(row) for row in capacity]
    assignments = {}
    num_dims = len(demands[0])
    sorted_items = sorted(range(len(demands)), key=lambda item: -sum(demands[item]))
    for position, item in enumerate(sorted_items):
        remaining_demands = np.array(
            [demands[other] for other in sorted_items[position:]], object
        ) * Fraction(1)
        moments = remaining_demands.T @ remaining_demands
        augmented = np.column_stack(
            (
                moments + np.eye(num_dims, dtype=object) * moments.trace() / 1000,
                remaining_demands[0],
            )
        )
        for row in range(num_dims):
            pivot = augmented[row] / augmented[row, row]
            augmented -= np.outer(augmented[:, row], pivot)
            augmented[row] = pivot
        required = min(demands[item][0], max(available for available, *_ in residual))
        candidate_bins = [
            bin_id
            for bin_id, (available, *_) in enumerate(residual)
            if available >= required
        ]
        assignments[item] = max(
            candidate_bins,
            key=lambda bin_id: augmented[:, -1] @ np.array(residual[bin_id], object),
        )
        residual[assignments[item]] = [
            available - used
            for available, used in zip(residual[assignments[item]], demands[item])
        ]
    return [assignments[item] for item in range(len(demands))]


def exact_top_k(vectors, query_ids, k, measure="inner_product"):
    """(query id, rank, id, score) for vectors of whole numbers, which meet only those of their own length."""

    def score(left, right):
        return sum(
            a * b if measure == "inner_product" else -((a - b) ** 2)
            for a, b in zip(left, right)
        )

    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = [
            (-score(query, vec), vec_id)
            for vec_id, vec in vectors.items()
            if vec_id != query_id and len(vec) == len(query)
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(rows)


def exact_covariance(vectors):
    """The covariance of vectors of whole numbers from centred products, as fractions rounded once."""
    matrix = np.array(vectors, object)
    count = len(vectors)
    centred = count * matrix - matrix.sum(axis=0)
    return (centred.T @ centred / count**3).astype(float)


def prefix_trie(conversations):
    """Build a prefix trie from a mapping of conv_id to (role, text) turns and return one row per node."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        node = None
        members[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            # Each node is keyed by its depth, its parent's minimum conv_id and its last turn.
            children[node].add(node := (depth, members[node][0], turn))
            members[node].append(conv_id)
    rows = {}
    for node in sorted(members, key=lambda node: -node[0] if node else 0):
        depth, parent_conv_id, (_, text) = node or (0, None, ("", ""))
        conv_ids, child_rows = members[node], [rows[child] for child in children[node]]
        terminal_ids = [
            str(conv_id) for conv_id in conv_ids if len(conversations[conv_id]) == depth
        ]
        rows[node] = {
            "conv_id": conv_ids[0],
            "depth": depth,
            "parent_conv_id": parent_conv_id,
            "tokens": len(text.encode()),
            "n_convs": len(conv_ids),
            "n_ends": len(terminal_ids),
            "n_children": len(child_rows),
            "n_leaves": sum(row["n_leaves"] for row in child_rows) or 1,
            "saved_tokens": (len(conv_ids) - 1) * len(text.encode())
            + sum(row["saved_tokens"] for row in child_rows),
            "ends_sha256": sha256(",".join(terminal_ids)),
        }
    return list(rows.values())


class KneserNey:
    """Reference Kneser-Ney language model using the textbook recursion over n-gram count dictionaries."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.vocabulary = {word for text in texts for word in split_words(text)}
        counts = raw_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        self.shares, self.backoffs = {}, {}
        for length in range(order, 0, -1):
            discounts = self._discounts(Counter(counts.values()))
            context_totals = Counter()
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
            for ngram, count in counts.items():
                if length == 1 or raw_counts[ngram] >= min_count:
                    self.shares[ngram] = (
                        count - discounts[min(count, 3) - 1]
                    ) / context_totals[ngram[:-1]]
                    self.backoffs[ngram[:-1]] = (
                        self.backoffs.get(ngram[:-1], 1) - self.shares[ngram]
                    )
            counts, raw_counts = (
                Counter(ngram[1:] for ngram in ngrams)
                for ngrams in (counts, raw_counts.elements())
            )

    @staticmethod
    def _discounts(count_of_counts):
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                count
                - (count + 1)
                * ratio
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def grams(self, text):
        words = [
            word if word in self.vocabulary else "an unknown"
            for word in split_words(text)
        ]
        return (
            word_ngrams(
                ["the begin"] * (self.order - 1) + words + ["the end"], self.order
            )
            if words
            else []
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        return self.shares.get(ngram, 0) + self.backoffs.get(
            ngram[:-1], 1
        ) * self.probability(ngram[1:])

    def perplexity(self, text):
        ngrams = self.grams(text)
        log_likelihood = sum(math.log(self.probability(ngram)) for ngram in ngrams)
        return math.exp(-log_likelihood / len(ngrams)) if ngrams else None
