"""Removal of long passages that repeat across documents, by recompression.

Each round gives every run of one symbol, then every pair of neighbours from two
halves of the alphabet, a name derived from what it holds. Names are thus global,
and equal passages get equal symbols but for a few at their edges. Every window
of words is filed under a high-level symbol inside it. Only windows whose symbol
also lies in another document can repeat; hashes of the whole windows then verify them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.llm.common import text_groups
from lacuna.session import ship_package

U = np.uint64
#: An odd multiplier of the rolling window hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Positions lie below this bit, a text's tag above.
TAG_SHIFT = 40
FOUND = "place int, kind int, docs binary, starts binary, counts binary, symbols binary, hashes binary"
#: Bytes of text per place where windows meet, so that a task stays as small however large the corpus.
PLACE_BYTES = 64 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit names."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def text_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), U, len(words))


def window_hashes(names: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` consecutive names."""
    powers = np.full(len(names), BASE, U)
    back = np.full(len(names), INVERSE, U)
    powers[:1] = back[:1] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    sums = np.concatenate([np.zeros(1, U), np.cumsum(mix(names) * powers, dtype=U)])
    return mix((sums[window:] - sums[:-window]) * back[:len(sums) - window])


def _least_name(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least scrambled name in each range of symbols."""
    scrambled, out, at = mix(names + U(1)), np.full(len(low), np.iinfo(U).max, U), low.copy()
    left = np.arange(len(low))
    while len(left):
        out[left] = np.minimum(out[left], scrambled[at[left]])
        at[left] += 1
        left = left[at[left] <= high[left]]
    return out


def window_symbols(names: np.ndarray, text: np.ndarray, starts: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """For each window start, a symbol of the highest level that still lies wholly inside the window.

    It depends on the window's own words alone: symbols at an end of the window
    that could take in a neighbour outside are left out, whatever lies there.
    Windows without such a symbol, within long runs of a word, get 0. ``text``
    numbers the text of each word; no symbol spans two texts.
    """
    same = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    place = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(names))))
    length = np.diff(np.append(heads, len(names))).astype(U)
    symbols, text = np.where(length > U(1), mix(names[heads] + length * U(BASE)), names[heads]), text[heads]
    low, high = place[starts] + 1, place[starts + window - 1] - 1
    found, left = np.zeros(len(starts), U), np.flatnonzero(low <= high)
    low, high = low[left], high[left]
    for level in range(rounds):
        first = mix(symbols + U(level)) & U(1) == 0  # may take in its right neighbour, if that is of the other half
        pair = np.append(first[:-1] & ~first[1:] & (text[1:] == text[:-1]), False)
        inner_low, inner_high = low + ~first[low], high - first[high]
        ends = inner_low > inner_high
        found[left[ends]] = _least_name(symbols, low[ends], high[ends])
        kept = np.concatenate([[True], ~pair[:-1]])
        place = np.cumsum(kept) - 1
        following = np.append(symbols[1:], U(0))
        symbols = np.where(pair, mix(symbols * U(3) + mix(following + U(level))), symbols)[kept]
        text, left = text[kept], left[~ends]
        low, high = place[inner_low[~ends]], place[inner_high[~ends]]
    found[left] = _least_name(symbols, low, high)
    return found


def _rows(place: np.ndarray, count: int, kind: int, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray,
          symbols: np.ndarray | None = None, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per place with the runs of windows that go there, and if given a symbol per run and a hash per window."""
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(count + 1))
    full = np.flatnonzero(np.diff(edges))
    if hashes is not None:
        first = np.concatenate([[0], np.cumsum(counts)])
        pick = np.arange(counts.sum()) + np.repeat(first[:-1][order] - np.concatenate([[0], np.cumsum(counts[order])])[:-1],
                                                   counts[order])
        hashes, ends = hashes[pick], np.concatenate([[0], np.cumsum(counts[order])])[edges]
    cut = lambda a, t: pa.array([a[order][edges[p]:edges[p + 1]].astype(t).tobytes() for p in full], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array(np.full(len(full), kind), pa.int32()), cut(docs, np.int64),
         cut(starts, np.int64), cut(counts, np.int32),
         pa.array([b""] * len(full), pa.binary()) if symbols is None else cut(symbols, np.uint32),
         pa.array([b"" if hashes is None else hashes[ends[p]:ends[p + 1]].tobytes() for p in full], pa.binary())],
        [c.split()[0] for c in FOUND.split(", ")])


def _runs(chosen: np.ndarray, docs: np.ndarray, starts: np.ndarray, key: np.ndarray | None = None) -> tuple:
    """Chosen windows that follow one another in a document (and share a key) as (first index, length)."""
    at = np.flatnonzero(chosen)
    if not len(at):
        return at, at
    new = (starts[at][1:] != starts[at][:-1] + 1) | (docs[at][1:] != docs[at][:-1])
    if key is not None:
        new |= key[at][1:] != key[at][:-1]
    first = np.flatnonzero(np.concatenate([[True], new]))
    return at[first], np.diff(np.append(first, len(at)))


def _shared(symbols: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another doc holds the same symbol."""
    order = np.argsort(symbols)
    heads = np.flatnonzero(np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]]))
    several = np.minimum.reduceat(docs[order], heads) < np.maximum.reduceat(docs[order], heads)
    out = np.empty(len(symbols), bool)
    out[order] = np.repeat(several, np.diff(np.append(heads, len(order))))
    return out


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller doc holds the same hash."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    heads = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    least = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.append(heads, len(order))))
    out = np.empty(len(hashes), bool)
    out[order] = docs[order] > least
    return out


def _prime(least: int) -> int:
    """The smallest odd prime from ``least`` on: ids with a common factor still spread over so many places."""
    n = max(3, least | 1)
    while any(n % d == 0 for d in range(3, int(n ** 0.5) + 1, 2)):
        n += 2
    return n


def remove_repeats(docs: DataFrame, window: int = 13, rounds: int = 3) -> DataFrame:
    """Remove every word of ``docs`` covered by a window of words that also starts in a document with a smaller doc_id.

    Windows are judged on the texts as they came. Adds n_words, n_removed and
    kept_text, the kept words joined by single spaces; columns of those names are
    replaced. Words are runs of anything but ASCII white space, taken unchanged.
    Null texts have no words. Rows that share a doc_id never remove words from
    each other. Rows with a null doc_id stay whole and remove nothing elsewhere.

    A passage that very many documents share is settled as far as possible where
    they are read: of the copies in one run of texts only the first travels on.
    Two different windows are taken for equal if their 64-bit hashes agree.
    """
    spark = docs.sparkSession
    ship_package(spark)
    base = docs.drop("n_words", "n_removed", "kept_text")
    size = base.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = _prime(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PLACE_BYTES))
    tagged = not base.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    tag = lambda text: (zlib.crc32(text.encode("utf-8", "surrogatepass")) & 0x7FFFFF) << TAG_SHIFT if tagged and text else 0

    def file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()
            for part in text_groups(texts, 5 << 20):
                words = [text_words(t) for t in texts[part]]
                count = np.array([len(w) for w in words])
                if count.max() < window:
                    continue
                names = word_names([w for ws in words for w in ws])
                text = np.repeat(np.arange(len(words)), count)
                starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:])
                hashes = window_hashes(names, window)[starts]
                symbols = window_symbols(names, text, starts, window, rounds)
                symbols = np.where(symbols == 0, hashes, symbols)
                owner = text[starts]
                doc = ids[part][owner]
                first_word = np.cumsum(count) - count
                place = starts - first_word[owner] + np.array([tag(t) for t in texts[part]], np.int64)[owner]
                at, length = _runs(np.ones(len(doc), bool), doc, place, symbols)
                known = np.repeat(_shared(symbols[at], doc[at]), length)
                known[known] = _repeats(hashes[known], doc[known])
                turn += 1
                at, length = _runs(known, doc, place)
                if len(at):
                    yield _rows(np.full(len(at), turn % places), places, 1, doc[at], place[at], length)
                at, length = _runs(~known, doc, place, symbols)
                if len(at):
                    yield _rows((symbols[at] % U(places)).astype(np.int64), places, 0, doc[at], place[at], length,
                                symbols[at] >> U(32), hashes[~known])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: ([], [], [], [], []), 1: ([], [], [], [], [])}
        for batch in batches:
            for i, kind in enumerate(batch.column("kind").to_pylist()):
                for out, name, t in zip(held[kind], ("docs", "starts", "counts", "symbols", "hashes"),
                                        (np.int64, np.int64, np.int32, np.uint32, U)):
                    out.append(np.frombuffer(batch.column(name)[i].as_buffer(), t).copy())
        if held[1][0]:
            doc, place, length = map(np.concatenate, held[1][:3])
            yield _rows(doc % places, places, 0, doc, place, length)
        if held[0][0]:
            doc, place, length, symbols, hashes = map(np.concatenate, held[0])
            shared = _shared(symbols, doc)
            hashes = hashes[np.repeat(shared, length)]
            doc, place, length = doc[shared], place[shared], length[shared]
            step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            doc, place = np.repeat(doc, length), np.repeat(place, length) + step
            at, length = _runs(_repeats(hashes, doc), doc, place)
            if len(at):
                yield _rows(doc[at] % places, places, 0, doc[at], place[at], length)

    known = base.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    verdicts = known.mapInArrow(file_windows, FOUND).repartitionById(places, F.col("place")).mapInArrow(judge, FOUND)
    rows = base.select(F.coalesce(F.pmod(F.col("doc_id").cast("long"), F.lit(places)), F.lit(0)).cast("int").alias("place"),
                       F.lit(1).alias("kind"), F.struct(*base.columns).alias("row"))
    both = (verdicts.select("place", "kind", "docs", "starts", "counts").unionByName(rows, allowMissingColumns=True)
            .repartitionById(places, F.col("place")).sortWithinPartitions("kind"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs = ([], [], []), None
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for i in np.flatnonzero(kinds == 0).tolist():
                for out, name, t in zip(held, ("docs", "starts", "counts"), (np.int64, np.int64, np.int32)):
                    out.append(np.frombuffer(batch.column(name)[i].as_buffer(), t).copy())
            rows = batch.filter(pa.array(kinds == 1)).column("row")
            if not len(rows):
                continue
            if runs is None:
                runs = [np.concatenate(h) if h else np.zeros(0, np.int64) for h in held]
                order = np.argsort(runs[0], kind="stable")
                runs, held = [r[order] for r in runs], None
            fields = dict(zip((f.name for f in rows.type), rows.flatten()))
            n_words, n_removed, kept = [], [], []
            for doc, text in zip(fields["doc_id"].to_pylist(), fields["text"]):
                text = text.as_py()
                words = text_words(text)
                cover = np.zeros(len(words) + 1, np.int64)
                if doc is not None:
                    own = slice(*np.searchsorted(runs[0], [doc, doc + 1]))
                    at = runs[1][own] - tag(text)
                    mine = (at >= 0) & (at < len(words))
                    np.add.at(cover, at[mine], 1)
                    np.add.at(cover, at[mine] + runs[2][own][mine] + window - 1, -1)
                stay = np.cumsum(cover[:-1]) == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay).tolist()]))
            yield pa.RecordBatch.from_arrays(
                [*fields.values(), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [*fields, "n_words", "n_removed", "kept_text"])

    schema = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    return both.select("kind", "docs", "starts", "counts", "row").mapInArrow(
        remove, StructType([*base.schema.fields, *schema.fields]))
