"""Naive single-node reference implementations of the operators, written from their specs and used as test oracles."""

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import xxhash


def spark_xxhash64(ints=(), longs=()):
    """Compute Spark's ``xxhash64`` over 32-bit integers followed by 64-bit integers."""
    state = 42
    for num_bytes, value in [*((4, n) for n in ints), *((8, n) for n in longs)]:
        state = xxhash.xxh64_intdigest(
            value.to_bytes(num_bytes, "little", signed=True), state
        )
    return state - (state >> 63 << 64)


def render_perspectives(turns):
    """Return the rendered dialogue and its loss spans for each conversation and participant."""
    dialogues = {}
    for conv_id, conv_turns in itertools.groupby(sorted(turns), lambda turn: turn[0]):
        conv_turns = list(conv_turns)
        for perspective in {speaker for _, _, speaker, _ in conv_turns} - {"system"}:
            text, spans = "", []
            for _, _, speaker, content in conv_turns:
                role = {"system": "system", perspective: "assistant"}.get(
                    speaker, f"user name={speaker}"
                )
                text += f"<|im_start|>{role}\n"
                spans += [(len(text), len(f"{text}{content}<|im_end|>"))] * (
                    speaker == perspective
                )
                text += f"{content}<|im_end|>\n"
            dialogues[conv_id, perspective] = text, spans
    return dialogues


def parse_warc_records(archive):
    """Yield each record's offset, header fields and payload, scanning sequentially by ``Content-Length``."""
    offset = 0
    while offset < len(archive):
        block_start = archive.index(b"\r\n\r\n", offset) + 4
        fields = dict(
            line.split(": ", 1)
            for line in archive[offset:block_start].decode().split("\r\n")[1:-2]
        )
        block_end = block_start + int(fields["Content-Length"])
        yield offset, fields, archive[block_start:block_end].partition(b"\r\n\r\n")[2]
        offset = block_end + 4


def ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[start : start + n]
        for word in words
        for n in (2, 3, 4)
        for start in range(len(word) - n + 1)
    ]


def languages(labelled, texts, min_share=5e-6, min_contrast=0.1):
    """Yield the predicted language and score for each text, using exact n-gram sets."""
    counts = defaultdict(Counter)
    for text, language in labelled:
        counts[language].update(ngrams(text))
    totals = {language: gram_counts.total() for language, gram_counts in counts.items()}

    def get_threshold(gram):
        return max(
            min_share,
            *(
                min_contrast * counts[language][gram] / totals[language]
                for language in counts
            ),
        )

    profiles = {
        lang: {
            g for g, n in counts[lang].items() if n / totals[lang] >= get_threshold(g)
        }
        for lang in sorted(counts)
    }
    for grams in (Counter(ngrams(text)) for text in texts):
        hits = {
            lang: sum(map(grams.get, profile & grams.keys()))
            for lang, profile in profiles.items()
        }
        yield (
            (max(hits, key=hits.get), max(hits.values()) / grams.total())
            if grams
            else ("und", 0)
        )


def _normalize_text(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _iter_dedup_units(text, passage_words):
    for line in re.finditer(r"[^\n]*\n?", text):
        if _normalize_text(line[0]):
            yield ("line", _normalize_text(line[0])), *line.span()
    words = list(re.finditer(r"\S+\s*", text))
    phrase_words = passage_words // 2 + 1
    word_hashes = [
        xxhash.xxh3_64_intdigest(_normalize_text(word[0]).encode()) for word in words
    ]
    powers = [pow(0x9E3779B97F4A7C15, n + 1, 1 << 64) for n in range(phrase_words)]
    phrase_hashes = [
        math.sumprod(word_hashes[n : n + phrase_words], powers) % (1 << 64)
        for n in range(len(words) - phrase_words + 1)
    ]
    windows = (
        range(n, n + passage_words - phrase_words + 1)
        for n in range(len(words) - passage_words + 1)
    )
    for first in sorted(
        {min(window, key=phrase_hashes.__getitem__) for window in windows}
    ):
        start = words[first].start()
        end = words[first + phrase_words - 1].end()
        yield ("phrase", _normalize_text(text[start:end])), start, end


def deduplicate_texts(texts, passage_words):
    """Yield each text with previously seen lines and winnowed phrases removed."""
    seen = set()
    for text in texts:
        chars = list(text)
        for unit, start, end in _iter_dedup_units(text, passage_words):
            if unit in seen:
                chars[start:end] = [""] * (end - start)
            seen.add(unit)
        yield "".join(chars)


def pack_sequences(doc_tokens, tiers=(256, 512, 1024)):
    """Pack one shard, yielding each sequence's tier and its ``(doc_id, start, length)`` pieces."""
    windows = [
        (doc_id, start)
        for doc_id, tokens in doc_tokens.items()
        for start in range(0, tokens, tiers[-1])
    ]
    pools = {tier: [] for tier in reversed(tiers)}
    for doc_id, start in sorted(
        windows, key=lambda window: spark_xxhash64(longs=(window[0], 0, window[1]))
    ):
        tier = next((tier for tier in tiers if doc_tokens[doc_id] <= tier), tiers[-1])
        pools[tier].append((doc_id, start, min(doc_tokens[doc_id] - start, tiers[-1])))
    for tier, tier_pool in pools.items():
        while tier_pool:
            pieces, gap = [], tier
            while gap and (
                eligible := [
                    pool for size, pool in pools.items() if size <= tier and pool
                ]
            ):
                pool = next(
                    (
                        pool
                        for pool in eligible
                        if any(length <= gap for *_, length in pool)
                    ),
                    eligible[0],
                )
                doc_id, start, length = min(
                    reversed(pool),
                    key=lambda piece: (piece[2] > gap, abs(piece[2] - gap)),
                )
                pool.remove((doc_id, start, length))
                pool += [(doc_id, start + gap, length - gap)] * (length > gap)
                pieces.append((doc_id, start, min(length, gap)))
                gap -= min(length, gap)
            yield tier, tuple(pieces)


def pivotal_sample_counts(sizes, rate, seed=0, fan_in=64):
    """Return the number of sampled copies of each document in one source, given document sizes keyed by ID."""
    copies = {doc_id: math.floor(rate) * (size > 0) for doc_id, size in sizes.items()}
    mass = {
        doc_id: rate % 1 * size for doc_id, size in sizes.items() if rate % 1 * size
    }
    nodes = {
        doc_id: spark_xxhash64((seed, 0), (doc_id, 0)) % math.ceil(len(sizes) / fan_in)
        for doc_id in mass
    }
    for level in itertools.count(1):
        pivots = {}
        for doc_id in sorted(
            nodes, key=lambda doc_id: spark_xxhash64((seed, level, 0), (doc_id, 0))
        ):
            if (pivot := pivots.setdefault(nodes[doc_id], doc_id)) == doc_id:
                continue
            total = mass[pivot] + mass[doc_id]
            upper = min(total, sizes[pivot])
            lower = total - min(total, sizes[doc_id])
            draw = (
                spark_xxhash64((seed, -level, 0), (doc_id, 0)) % (1 << 64) >> 11
            ) / (1 << 53)
            winner, loser = (
                (pivot, doc_id)
                if draw * (upper - lower) < mass[pivot] - lower
                else (doc_id, pivot)
            )
            is_selected = total >= sizes[winner]
            copies[winner] += is_selected
            pivots[nodes[doc_id]] = loser if is_selected else winner
            mass[pivots[nodes[doc_id]]] = total - sizes[winner] * is_selected
        nodes = {doc_id: node // fan_in for node, doc_id in pivots.items()}
        if fan_in**level >= len(sizes):
            return {
                doc_id: count + (doc_id in nodes and 2 * mass[doc_id] >= sizes[doc_id])
                for doc_id, count in copies.items()
            }
