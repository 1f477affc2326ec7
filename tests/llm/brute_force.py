"""What the corpus operators should find, stated word by word in plain Python."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def quality_counts(text):
    text = text or ""
    own = words(text)
    runs = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(own),
        "word_chars": sum(map(len, own)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def licence_phrases(text, phrases):
    """Number of words, places of the phrases and their labels."""
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in phrases.items():
        parts = phrase.split()
        for i in range(len(own) - len(parts) + 1):
            if own[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(own), sorted(places), ",".join(sorted(labels))


def kept_words(texts, length=50):
    """For each key the words outside runs that start in a text with a lower key as well, and their number before."""
    own = {key: words(text) for key, text in texts.items()}
    earliest = {}
    for key in sorted(own):
        for i in range(len(own[key]) - length + 1):
            earliest.setdefault(tuple(own[key][i : i + length]), key)
    kept = {}
    for key, ws in own.items():
        gone = set()
        for i in range(len(ws) - length + 1):
            if earliest[tuple(ws[i : i + length])] < key:
                gone.update(range(i, i + length))
        kept[key] = (" ".join(w for i, w in enumerate(ws) if i not in gone), len(ws))
    return kept


def shingles(text, size=5):
    own = words(text)
    return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())


def similar_pairs(texts, least=0.8):
    """Pairs of keys whose texts have a Jaccard similarity of ``least`` or more between their shingles."""
    sets = {key: shingles(text) for key, text in texts.items()}
    holders = defaultdict(list)
    for key, own in sets.items():
        for shingle in own:
            holders[shingle].append(key)
    common = Counter()
    for keys in holders.values():
        common.update((a, b) for a in keys for b in keys if a < b)
    return {(a, b) for (a, b), n in common.items() if n >= least * (len(sets[a]) + len(sets[b]) - n)}


def lowest_of_groups(keys, pairs):
    """The lowest key that each key is linked to, through others as well."""
    root = {key: key for key in keys}

    def find(key):
        while root[key] != key:
            root[key] = root[root[key]]
            key = root[key]
        return key

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {key: find(key) for key in keys}
