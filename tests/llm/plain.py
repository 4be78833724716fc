"""Plain single-process versions of the text operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def exact_copies(rows):
    ids, n = {}, Counter()
    for i, text in rows:
        n[text or ""] += 1
        ids[text or ""] = max([x for x in (i, ids.get(text or "")) if x is not None], default=None)
    return [(i, ids[t or ""], n[t or ""], i == ids[t or ""], sha256(t or "")) for i, t in rows]


def near_copies(rows, size, percent):
    sets = []
    for _, text in rows:
        w = spaced(fold(text))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    found = defaultdict(list)
    for i, s in enumerate(sets):
        met = Counter(j for x in s for j in found[x])
        for j, common in met.items():
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                group[top(i)] = top(j)
        for x in s:
            found[x].append(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min([x for x in (doc, least.get(top(i))) if x is not None], default=None)
    return [(d, len(s), least[top(i)], d == least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def benchmark_words(rows, items, size):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", fold(text))

    windows = defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i : i + size])].add(str(name))
    sizes, out = {len(x) for x in windows}, []
    for doc, text in rows:
        w, hit, names = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (x := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[x]
        bad = len(hit) > 0 and 20 * len(hit) >= len(w)
        out.append((doc, len(w), len(hit), len(names), sha256(",".join(sorted(names))), bad))
    return out


def without_repeats(rows, size):
    words = [spaced(text) for _, text in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((doc, len(w), len(gone), sha256(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out


KINDS = ("email", "ip", "card", "phone")


def luhn(digits):
    turned = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(turned)) % 10 == 0


def personal_data(text):
    text, spans = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return [f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans)]


def collocations(rows, least, most):
    """Strongest phrases of each language among ``(lang, text)`` rows, counted one by one."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            for size in range(1, 5):
                counts[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in frequent.items():
            parts = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            inside |= {s for s in parts if 100 * a >= 80 * f[s]}
        found = []
        for p in frequent.keys() - inside:
            cuts = [(2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out
