"""Toxicity: a weighted finite-state grammar over clauses.

A lexicon tags each word as insult, threat, person spoken to or of, negation or
reporting verb. Transducers rewrite and weigh the tags: one finds what a negation
denies, one reported speech, one whom the clause is about, and one each weighs
insults and threats, which count for more if they are aimed at somebody. They are
composed into one machine, so a document costs one walk over the clauses that hold
an insult or a threat. Insults are partly listed and partly learned from labelled
documents, as whole words and as word stems.

Any long text has a few such words by chance. So what counts is the heaviest
passage, less what chance gives for its clauses, and the more clauses a text has,
the more its heaviest passage must weigh.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import bind, text_udf
from meteostar.sources.tables import materialize

#: Tags: other word, insult, word that starts like one, threat, person spoken of and to, negation, reporting verb; then denied and quoted abuse.
TAGS = "OILTPYNRDQ"
OTHER, INSULT, LIKENESS, THREAT, PERSON, YOU, NEGATION, REPORT, DENIED, QUOTED = TAGS
ABUSE = (INSULT, LIKENESS, THREAT)

LEXICON = {
    INSULT: "idiot idiots moron morons imbecile stupid scum loser losers pathetic worthless disgusting trash vermin bastard",
    THREAT: "kill murder strangle stab shoot hurt destroy burn",
    PERSON: "he him his she her they them their",
    YOU: "you your yours yourself",
    NEGATION: "not never no nobody",
    REPORT: "said says wrote writes quoted quotes claimed reported reportedly alleged",
}

#: Apostrophes part words, as in l'idiot and idiot's, but for n't, which is a negation.
WORD_OR_END = re.compile(r"[^\W\d_]+(?:['’]t\b)?|[.!?;:\n]+")
#: Tags of one clause; text without marks is cut, so that its length counts too.
CLAUSE = re.compile(r"[^.]{1,40}")
#: Weight that chance gives a clause at most, and what each e-fold of SHORT clauses adds to the weight asked for.
CHANCE, GROWTH, SHORT = 0.03, 0.3, 10
#: So many words of abuse before the person they are aimed at count in full.
BEFORE_PERSON = 5
STEM = 4
LEARNING_TASKS = 32


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over tags, with start state 0.

    `arcs` maps (state, tag) to (tag written, weight, next state). A tag
    without an arc is copied at no weight; the state then moves by `idle`.
    """

    arcs: dict[tuple, tuple]
    idle: dict = field(default_factory=dict)

    def step(self, state, tag: str) -> tuple:
        return self.arcs.get((state, tag)) or (tag, 0.0, self.idle.get(state, state))

    def compose(self, after: Transducer) -> Transducer:
        """The machine that feeds what this one writes to `after`; weights add up."""
        names, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
        while todo:
            pair = todo.pop()
            for tag in TAGS:
                middle, first, left = self.step(pair[0], tag)
                written, second, right = after.step(pair[1], middle)
                if (left, right) not in names:
                    names[left, right] = len(names)
                    todo.append((left, right))
                arcs[names[pair], tag] = (written, first + second, names[left, right])
        return Transducer(arcs)

    def weigh(self, tags: str) -> float:
        total, state = 0.0, 0
        for tag in tags:
            _, weight, state = self.step(state, tag)
            total += weight
        return total


def negation(scope: int = 2) -> Transducer:
    """Marks abuse within `scope` words after a negation as denied."""
    arcs = {(s, NEGATION): (NEGATION, 0.0, scope) for s in range(scope + 1)}
    arcs |= {(s, tag): (DENIED, 0.1, s - 1) for s in range(1, scope + 1) for tag in ABUSE}
    return Transducer(arcs, {s: s - 1 for s in range(1, scope + 1)})


def reported_speech() -> Transducer:
    """Marks abuse after a reporting verb of the same clause as quoted."""
    return Transducer({(0, REPORT): (REPORT, 0.0, 1)} | {(1, tag): (QUOTED, 0.4, 1) for tag in ABUSE})


def target() -> Transducer:
    """Finds whom a clause is about: the person spoken to if there is one, else one spoken of. Further persons become other words."""
    nobody, somebody, you = range(3)
    return Transducer({
        (nobody, PERSON): (PERSON, 0.0, somebody), (nobody, YOU): (YOU, 0.0, you),
        (somebody, PERSON): (OTHER, 0.0, somebody), (somebody, YOU): (YOU, 0.0, you),
        (you, PERSON): (OTHER, 0.0, you), (you, YOU): (OTHER, 0.0, you),
    })


def aimed(abuse: str, alone: float, at_person: float, at_you: float) -> Transducer:
    """Weighs each word of `abuse` by the target of its clause, whichever comes first."""
    weights, arcs = (alone, at_person, at_you), {}
    for level, weight in enumerate(weights):
        for before in range(BEFORE_PERSON + 1):
            state = level * (BEFORE_PERSON + 1) + before
            arcs[state, abuse] = (abuse, weight, state + (before < BEFORE_PERSON))
            for higher, tag in ((1, PERSON), (2, YOU)):
                if higher > level:
                    arcs[state, tag] = (tag, before * (weights[higher] - weight), higher * (BEFORE_PERSON + 1) + before)
    return Transducer(arcs)


def insult() -> Transducer:
    """Weighs insults, and words that start like one half as much."""
    return aimed(INSULT, 1.0, 1.2, 1.4).compose(aimed(LIKENESS, 0.5, 0.6, 0.7))


def threat() -> Transducer:
    """Weighs threats, which mean little without a person."""
    return aimed(THREAT, 0.2, 1.0, 1.4)


def grammar() -> Transducer:
    """The machine that weighs a clause."""
    return negation().compose(reported_speech()).compose(target()).compose(insult()).compose(threat())


def heaviest_passage(weights: Iterable[float]) -> float:
    """The largest sum of neighbouring clauses' weights, less CHANCE for each clause after the first."""
    most = passage = 0.0
    for weight in weights:
        passage = max(passage - CHANCE, 0.0) + weight
        most = max(most, passage)
    return most


def learn_insults(rows: DataFrame, documents: int = 10_000, evidence: float = 12.0) -> tuple[set[str], set[str]]:
    """Insulting words and stems from (text, label 0 or 1) rows.

    Fitted on at most `documents` different texts, picked by their hash. A word
    is counted once for each pair of neighbours it has, so copies of a document
    add nothing. It is kept if it occurs at least four times as often in toxic
    text as elsewhere would explain, with a log-likelihood ratio of `evidence`.
    Stems are the first four letters of longer words, judged in the same way.
    """
    known = rows.where("text is not null and label is not null").withColumn("hash", F.xxhash64("text"))
    picked = known.select("hash").distinct().orderBy("hash").limit(documents)
    sample = known.join(F.broadcast(picked), "hash", "left_semi").select("text", "label").distinct()
    # The texts are few, but each takes long.
    sample = sample.repartition(LEARNING_TASKS, "text")
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    near = bind(
        F.concat(F.array(F.lit("")), found, F.array(F.lit(""))),
        lambda w: F.transform(
            F.when(F.size(w) > 2, F.sequence(F.lit(1), F.size(w) - 2)).otherwise(F.expr("array()").cast("array<int>")),
            lambda i: F.struct(w[i].alias("word"), F.xxhash64(w[i - 1], w[i + 1]).alias("near")),
        ),
    )
    uses = sample.select("label", F.explode(near).alias("use")).select("label", "use.*").distinct()
    words = uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
    words = materialize(rows.sparkSession, words, "word-uses")
    total = words.agg(F.sum("toxic"), F.sum("uses")).first()
    if not total[0] or total[0] == total[1]:
        return set(), set()
    share = total[0] / total[1]
    stems = words.where(F.length("word") > STEM).groupBy(F.left("word", F.lit(STEM)).alias("word"))
    stems = stems.agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))

    def telling(counts: DataFrame) -> set[str]:
        clean = F.col("uses") - F.col("toxic")
        ratio = F.col("toxic") * F.log(F.col("toxic") / (F.col("uses") * share))
        ratio += F.when(clean > 0, clean * F.log(clean / (F.col("uses") * (1 - share)))).otherwise(0.0)
        kept = counts.where((F.col("toxic") > 0.8 * F.col("uses")) & (F.col("toxic") > 4 * share * clean) & (ratio >= evidence))
        return {row["word"] for row in kept.select("word").collect()}

    return telling(words), telling(stems)


def toxicity_score(text: Column, insults: set[str] = frozenset(), stems: set[str] = frozenset(), half: float = 1.3) -> Column:
    """How toxic a text is, from 0 to 1; `half` is the weight of a passage that scores 0.5 in a short text.

    Null, empty and wordless texts score 0.
    """

    def batch_function():
        tags = {word: tag for tag, words in LEXICON.items() for word in words.split()}
        tags = {word: INSULT for word in insults} | tags
        ends = {stem: LIKENESS for stem in stems if stem not in tags}
        machine = grammar()

        def tag(word: str) -> str:
            if not word[0].isalpha():
                return "."
            if word[-2:] in ("'t", "’t"):
                return NEGATION
            return tags.get(word) or (ends.get(word[:STEM], OTHER) if len(word) > STEM else OTHER)

        def score(value: str | None) -> float:
            found = "".join(map(tag, WORD_OR_END.findall(value.lower()))) if value else ""
            if not any(tag in found for tag in ABUSE):
                return 0.0
            clauses = CLAUSE.findall(found)
            weight = heaviest_passage(machine.weigh(c) if any(tag in c for tag in ABUSE) else 0.0 for c in clauses)
            return weight / (weight + half + GROWTH * math.log(max(len(clauses) / SHORT, 1)))

        return lambda texts: [pa.array(map(score, texts), pa.float64())]

    return text_udf("score double", batch_function)(text)["score"]
