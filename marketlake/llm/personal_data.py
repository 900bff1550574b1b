"""Find personal data in texts: email addresses, IP addresses, card and phone numbers.

Plain patterns find the well-formed cases; these are always kept. They miss a number
that stands right beside other digits, as a pattern takes the whole run and then fails
its check. So generators propose every overlapping part of such runs, and boosted
trees judge each proposal by its format and the text around it. The trees learn from
the whole corpus and from written forms that every corpus may hold, so that they also
work where a corpus has few numbers. Each kind has a threshold, set on proposals that the
judging trees have not seen, if there are enough of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[+(]?[0-9][0-9\x20().-]*[0-9]")
_GROUP = re.compile(r"[0-9]+")
_JOINED_BEFORE = re.compile(r"[0-9][.-]?\Z|[0-9] ?\(\Z|\+[0-9]+[\x20().-]*\Z")
_JOINED_AFTER = re.compile(r"\)\x20?[0-9]|[.-]?[0-9]")
_LEFT_OF_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z")

#: Words that often stand before such data.
CUES = re.compile(r"(?i)\b(mail|e-mail|contact|write|ip|host|server|address|card|visa|credit|account|tel|phone|call|fax|mobile)\b")


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def accepts(kind: str, found: str) -> bool:
    """The check that a match of ``kind`` has to pass."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    digits = "".join(_GROUP.findall(found))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind's pattern, accepted or not."""
    if "@" in text:
        # The pattern can only start in the run of characters before an @, which is much faster to find from there.
        done = 0
        at = text.find("@")
        while at >= 0:
            if left := _LEFT_OF_AT.search(text, max(done, _run_start(text, done, at)), at):
                if match := _EMAIL.match(text, left.start()):
                    done = match.end()
                    yield "email", match.start(), done
            at = text.find("@", max(at + 1, done))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def _run_start(text: str, first: int, at: int) -> int:
    """Where the address characters before ``at`` begin."""
    while at > first and (text[at - 1].isascii() and text[at - 1].isalnum() or text[at - 1] in "._%+-"):
        at -= 1
    return at


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Overlapping candidates of each number kind: parts of digit runs between group ends."""
    for run in _RUN.finditer(text):
        groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, run.start(), run.end())]
        for i in range(len(groups)):
            digits = 0
            for j in range(i, min(len(groups), i + 19)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                start, end = groups[i][0], groups[j][1]
                inner = text[start:end]
                if j == i + 3 and inner.count(".") == 3 and len(inner) == digits + 3:
                    yield "ip", start, end
                if digits >= 16 and len(inner) <= digits + j - i and not re.search(r"[().]", inner):
                    yield "card", start, end
                opened = text[start - 1:start] == "+" or text[start - 1:start] == "(" and ")" in inner
                if 8 <= digits <= 15 and (opened or i == 0 or text[groups[i - 1][1]:start].strip(" -.") == ""):
                    yield "phone", start - opened, end


#: What the trees see of a proposal.
FEATURES = ("kind", "digits", "groups", "longest group", "plus", "check digit", "parts in range", "separators",
            "letter beside", "cue before", "quoted", "brackets", "dots", "year first", "numbers beside", "number joined")

#: Forms that the trees always learn, the number in angle brackets: each # stands for any digit, and cards get a right check digit.
FORMS = {
    ("phone", True): [
        "<+# (###) ###-####>", "<+# (###) ###-####> 1##.1##.#.#", "<+# (###) ###-####> ################", "#### <+## ## #######>",
        "tel <0## #######>", "phone <0#### ######>", "call <###-###-####> or", "fax: <0##########>", "mobile <### ### ####>",
        "<(###) ###-####>", "or <(###) ###-####> now", "at ## <(###) ###-####>", "tel <0## #######> ####",
        "tel. <(0##) ### ## ##>",
    ],
    ("phone", False): [
        "on <20##-0#-1#> the", "<20##-1#-0# 1#>:##", "in <########> parts", "number <##########> of", "a<#########>f", "<19##-20##>",
        "= \"<##########>e", "isbn <97#-#-##-######-#>", "host <1##.1##.##.#>", "+# (<###) ###-####>", "<+# (###) ###>-####",
        "<+# (###) ###-#### 1##>.1##.#.#", "<1 ### ### ###> people", "## ### #### <#### ####> ### ## #### ## ####",
        "### ### <### ### ####> ### ### ### ###", "#,##,#,###,<########>,##,###,#,##", "#.## #.## <#.## #.## #.##> #.## #.##",
    ],
    ("card", True): [
        "<################>", "################ <################>", "<################> ################", "<#### #### #### ####> ##",
        "card ## <#### #### #### ####>", "<####-####-####-####> ##-##", "#### #### #### #### <#### #### #### ####>",
        "<#### #### #### ####> #### #### #### #### ##", "#### #### #### #### <#### #### #### ####> ##",
    ],
    ("card", False): [
        "#### #### #### <#### #### #### ####> #### #### #### #### ####", "## ### ### <### #### ### ### ###> ## ### #### ### ##",
        "<#### #### #### ####> #### #### #### #### #### #### #### #### #### ####",
        "#### #### #### #### #### #### #### #### #### #### <#### #### #### ####>",
        "a<################>f", "= \"<################>e", "## ## ## ## ## <## ## ## ## ## ## ## ##> ## ## ## ## ##",
    ],
    ("ip", True): ["<1##.1##.##.#>", "#### <1##.##.#.1##>", "###.<1##.1##.##.1#> in", "host <##.#.#.##>"],
    ("ip", False): ["#.#.#.<#.#.#.##>.#.#.#", "#.#.<##.##.#.#>.##.#", "<3##.1##.##.#>", "a<#.#.#.#>b"],
}

#: Words right before a number that tell its kind.
_CUED = {
    "phone": re.compile(r"(?i)\b(tel|phone|call|fax|mobile)[^A-Za-z0-9]{1,3}\Z"),
    "card": re.compile(r"(?i)\b(card|visa|credit)[^A-Za-z0-9]{1,3}\Z"),
    "ip": re.compile(r"(?i)\b(ip|host|server)[^A-Za-z0-9]{1,3}\Z"),
}
_GOES_ON = re.compile(r"[\x20().-]{0,2}[0-9]")

#: With so many numbers close by, a number counts as part of a table.
TABLE = 8

#: Threshold of a kind with fewer than ``ENOUGH`` positives, or whose proposals never reach the precision.
FEW, ENOUGH = 0.8, 20

#: The trees tell no larger values of a feature apart, so that examples have a limited number of forms.
MOST = 20


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    found = text[start:end]
    groups = _GROUP.findall(found)
    digits = "".join(groups)
    before, after = text[max(0, start - 30):start], text[end:end + 3]
    return [
        KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), found.startswith("+"),
        bool(digits) and luhn(digits), all(len(g) <= 3 and int(g) <= 255 for g in groups), len(set(found) - set(digits) - {"+"}),
        before[-1:].isalpha() or after[:1].isalpha(),
        bool(CUES.search(before)), before[-1:] in "\"'=" and before != "",
        "(" in found and ")" in found, found.count("."), bool(groups) and len(groups[0]) == 4 and groups[0][:2] in ("19", "20"),
        len(_GROUP.findall(text, max(0, start - 50), start)) + len(_GROUP.findall(text, end, end + 50)), bool(_JOINED_BEFORE.search(before) or _JOINED_AFTER.match(after)),
    ]


def labelled(text: str) -> Iterator[tuple[tuple[str, int, int], list[float], bool]]:
    """Candidates whose surroundings tell whether they are personal data, with their features and that answer.

    Pattern matches that pass their check are; so are numbers between a word for their kind and the end of
    the digits. Numbers that fail their check, lie within such a match or a word, or stand in a table of
    numbers are not. Two cards side by side are no table. All other candidates are left out.
    """
    good = {m for m in matches(text) if accepts(*_found(text, m))}
    for match in sorted(good):
        yield match, features(text, *match), True
    others = sorted(set(proposals(text)) - good)
    passed = {c for c in others if accepts(*_found(text, c))}
    card_starts, card_ends = ({c[i] for c in passed if c[0] == "card"} for i in (1, 2))
    taken = [(s, e) for _, s, e in good]
    for candidate in others:
        kind, start, end = candidate
        x = dict(zip(FEATURES, values := features(text, *candidate)))
        if candidate not in passed or x["letter beside"] or any(s < end and start < e for s, e in taken):
            yield candidate, values, False
        elif x["numbers beside"] >= TABLE:
            if kind != "card" or start - 1 not in card_ends and end + 1 not in card_starts:
                yield candidate, values, False
        elif _CUED[kind].search(text, max(0, start - 12), start) and not x["year first"] and not _GOES_ON.match(text, end):
            yield candidate, values, True


def _form_examples(copies: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``FORMS``, each filled with ``copies`` numbers."""
    rng, x, y = np.random.default_rng(0), [], []
    for (kind, good), forms in FORMS.items():
        for form in forms:
            start, end = form.index("<"), form.index(">") - 1
            for _ in range(copies):
                text = re.sub("#", lambda _: str(rng.integers(10)), form.replace("<", "").replace(">", ""))
                if kind == "card":
                    last = next(d for d in "0123456789" if luhn("".join(_GROUP.findall(text[start:end - 1] + d))))
                    text = text[:end - 1] + last + text[end:]
                x.append(features(text, kind, start, end))
                y.append(good)
    return np.minimum(np.array(x, float), MOST), np.array(y, float)


class BoostedTrees:
    """Gradient boosting of small trees that ask one question per level, with log loss."""

    def __init__(self, depth: int = 4, rounds: int = 40, rate: float = 0.3):
        self.depth, self.rounds, self.rate, self.trees, self.start = depth, rounds, rate, [], 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        self.start = float(np.log((weight @ y + 1) / (weight @ (1 - y) + 1)))
        score = np.full(len(y), self.start)
        questions = [(f, c) for f in range(x.shape[1]) for c in np.unique(x[:, f])[:-1]]
        answers = np.stack([x[:, f] > c for f, c in questions])
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = weight * (y - p), weight * p * (1 - p)
            leaf, asked = np.zeros(len(y), np.int64), []
            for _ in range(self.depth):
                gains = [self._gain(2 * leaf + a, slope, bend, 2 << len(asked)) for a in answers]
                asked.append(int(np.argmax(gains)))
                leaf = 2 * leaf + answers[asked[-1]]
            values = self.rate * np.bincount(leaf, slope, 1 << self.depth) / (np.bincount(leaf, bend, 1 << self.depth) + 1.0)
            self.trees.append(([questions[q] for q in asked], values))
            score += values[leaf]
        return self

    @staticmethod
    def _gain(leaf: np.ndarray, slope: np.ndarray, bend: np.ndarray, leaves: int) -> float:
        return float((np.bincount(leaf, slope, leaves) ** 2 / (np.bincount(leaf, bend, leaves) + 1.0)).sum())

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for asked, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in asked:
                leaf = 2 * leaf + (x[:, feature] > cut)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))


def learn(docs: DataFrame, sample: int = 20_000, precision: float = 0.99, text_column: str = "text") -> dict:
    """Trains the trees on ``FORMS`` and all proposals that ``labelled`` can judge, and sets each kind's threshold.

    Equal examples are counted where they are found, so only their forms and numbers are gathered. The positive
    and the negative examples of every kind weigh as much as an equal part of ``sample`` examples at most, so a
    kind that is rare among many numbers is learned like others. For the thresholds, trees that learned from one
    half of the texts judge the other half. A kind's threshold is the lowest at which all proposals, as often as they
    occur, reach ``precision``. A kind that never does, or that has fewer than ``ENOUGH`` positives, has the threshold ``FEW``.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for half, text in zip(batch["half"], batch["text"]):
                found.update((half, good, tuple(min(int(v), MOST) for v in x)) for _, x, good in labelled(text))
            yield pd.DataFrame([(*form, n) for form, n in found.items()], columns=["half", "good", "x", "n"])

    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))
    halves = texts.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    rows = (
        halves.mapInPandas(examples, "half int, good boolean, x array<int>, n long")
        .groupBy("half", "good", "x").agg(F.sum("n").alias("n")).toPandas()
    )
    x, y = _form_examples()
    if not len(rows):
        return {"trees": BoostedTrees().fit(x, y, np.ones(len(y))), "thresholds": dict.fromkeys(KINDS, FEW)}
    own_x, own_y = np.stack(rows["x"].to_numpy()).astype(float), rows["good"].to_numpy(float)
    half, times = rows["half"].to_numpy(), rows["n"].to_numpy(float)
    # The same order in every run, as sums depend on it.
    order = np.lexsort([half, own_y, *own_x.T])
    own_x, own_y, half, times = own_x[order], own_y[order], half[order], times[order]
    group = (2 * own_x[:, 0] + own_y).astype(int)
    weight = times * np.minimum(1.0, sample / (2 * len(KINDS)) / np.bincount(group, times)[group])

    def trained(part: np.ndarray) -> BoostedTrees:
        return BoostedTrees().fit(np.concatenate([x, own_x[part]]), np.concatenate([y, own_y[part]]),
                                  np.concatenate([np.ones(len(y)), weight[part]]))

    p, thresholds = np.empty(len(own_y)), {}
    for judged in (half == 0, half == 1):
        p[judged] = trained(~judged).probability(own_x[judged])
    for k, kind in enumerate(KINDS):
        own = own_x[:, 0] == k
        order = np.argsort(-p[own], kind="stable")
        good, weights = own_y[own][order], times[own][order]
        right = np.cumsum(good * weights) / np.cumsum(weights)
        thresholds[kind] = FEW
        if good @ weights >= ENOUGH and (right >= precision).any():
            # Halfway to the next proposal, as any threshold between the two is equally precise.
            last, scores = np.flatnonzero(right >= precision)[-1], np.append(p[own][order], 0.0)
            thresholds[kind] = max(0.5, float(scores[last:last + 2].mean()))
    return {"trees": trained(half >= 0), "thresholds": thresholds}


def _found(text: str, match: tuple[str, int, int]) -> tuple[str, str]:
    return match[0], text[match[1]:match[2]]


def find_spans(text: str, model: dict) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the patterns, and further ones that the trees select; neither overlap."""
    if not text:
        return [], []
    base = [m for m in matches(text) if accepts(*_found(text, m))]
    new = []
    if model["thresholds"]:
        taken = sorted((s, e) for _, s, e in base)
        free = [c for c in proposals(text) if c[0] in model["thresholds"] and accepts(*_found(text, c)) and not any(s < c[2] and c[1] < e for s, e in taken)]
        if free:
            p = model["trees"].probability(np.array([features(text, *c) for c in free], float))
            for _, (kind, start, end) in sorted(((-q, c) for q, c in zip(p, free) if q >= model["thresholds"][c[0]]), key=lambda x: (x[0], x[1][1] - x[1][2], x[1])):
                if not any(s < end and start < e for _, s, e in new):
                    new.append((kind, start, end))
    return base, new


def _ordered(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))]


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first and longest counts."""
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in sorted(((s, e, k) for k, s, e in spans), key=lambda x: (x[0], -x[1])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def annotate(docs: DataFrame, model: dict, text_column: str = "text") -> DataFrame:
    """Adds ``base_spans``, ``spans`` (kind, start, end in code points) and ``redacted`` to every row.

    ``base_spans`` are the accepted pattern matches; ``spans`` also has those that the trees
    add. Both are ordered by kind, then start. A NULL text has no spans and stays NULL. Whole texts are
    read; input columns named like the new ones are replaced.
    """
    kept = docs.drop("base_spans", "spans", "redacted")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[text_column].astype(object).where(batch[text_column].notna(), None).tolist()
            found = [find_spans(t, model) for t in texts]
            yield batch.assign(
                base_spans=[_ordered(base) for base, _ in found], spans=[_ordered(base + new) for base, new in found],
                redacted=[redacted(t, base + new) for t, (base, new) in zip(texts, found)])

    spans = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    schema = kept.select("*", spans.alias("base_spans"), spans.alias("spans"), F.lit(None).cast("string").alias("redacted")).schema
    return kept.mapInPandas(apply, schema)
