"""Classify strings as random or ordinary identifiers, with one character Markov chain per class."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regvault.functions.sql import let, struct_expr
from regvault.llm.frames import bounded_sample, numbers, string_array_literal
from regvault.runtime.frames import aggregate_by, union_by_name

ALPHABET = string.ascii_lowercase + string.digits + string.ascii_uppercase + "+/_-"

# Words commonly used in identifiers, for corpora that contain little source code.
_CODE_WORDS = (
    """abstract access account adapter add application array async authentication base
    block buffer builder button cache callback check class click client column config connection
    context controller count create current data database default delete document download element
    error event exception execute factory field file filter find format function get handler header
    http image index initialize input instance interface item java json key layout length library
    list load local manager map max message method model module name network next node number object
    option output package parse path private process project property provider public query queue
    read request resource response result return row schema server service session set size source
    start state static stream string system table test text thread time type update user utils
    validate value version view window with worker write""".split()
)

# SQL expressions that build an identifier from three words `a`, `b`, `c` and a number `n`.
_NAMING_STYLES = (
    "a || initcap(b) || initcap(c)",
    "initcap(a) || initcap(b) || initcap(c)",
    "concat_ws('_', a, b, c)",
    "upper(concat_ws('_', a, b, c))",
    "concat_ws('-', a, b, c, n % 10000, n % 13)",
    "concat_ws('/', '', a, b, n % 1000, c)",
    "a || b || c",
    "upper(a || b || c)",
    "a || initcap(b) || n % 100",
    "string(n)",
)

# SQL expressions that encode 32 random `bytes` as a key.
_KEY_STYLES = (
    "lower(hex(bytes))",
    "hex(bytes)",
    "rtrim('=', base64(bytes))",
    "translate(base64(bytes), '+/=', '-_')",
    "translate(base64(bytes), '+/=', '')",
    "upper(translate(base64(bytes), '+/=', ''))",
    "lower(translate(base64(bytes), '+/=', ''))",
)

_N_STATES = len(ALPHABET) + 1
_SMOOTHING_WEIGHT = 0.05


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition.

    A character's state is its 1-based index in `ALPHABET`. State 0 represents the start of the
    string or any other character.
    """

    step_ratios: list[list[float]]

    def log_ratio(self, text: str) -> str:
        """Build a SQL expression for a string's log-likelihood ratio; positive means random."""
        merge_expr = struct_expr(
            state="next",
            total=f"chain.total + ratios[chain.state * {_N_STATES} + next]",
        )
        return let(
            f"""aggregate({_to_markov_states(text)}, {struct_expr(state="0", total="0D")},
                (chain, next) -> {merge_expr}, chain -> chain.total)""",
            ratios=numbers(
                (ratio for row in self.step_ratios for ratio in row), "double"
            ),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model by counting character transitions in `samples` (`text`, boolean `is_random`).

    Each chain is smoothed with a uniform distribution, so one unseen transition cannot dominate the
    score. Rows with nulls are ignored and duplicates are counted each time. With no samples, every
    string scores 0.
    """
    sequences = samples.where("text != ''").selectExpr(
        "is_random", f"{_to_markov_states('text')} AS states"
    )
    transition_expr = struct_expr(state="coalesce(get(states, i - 1), 0)", next="next")
    transitions = sequences.selectExpr(
        "is_random", f"inline(transform(states, (next, i) -> {transition_expr}))"
    )
    counts = aggregate_by(transitions, ["is_random", "state", "next"], "count(*) AS n")
    frequencies = counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY is_random, state) AS share"
    )
    probs = {
        (row.is_random, row.state, row.next): row.share for row in frequencies.collect()
    }

    def log_prob(*transition: int) -> float:
        return math.log(
            (1 - _SMOOTHING_WEIGHT) * probs.get(transition, 0)
            + _SMOOTHING_WEIGHT / _N_STATES
        )

    def log_ratio(*transition: int) -> float:
        return round(log_prob(True, *transition) - log_prob(False, *transition), 2)

    return RandomnessModel(
        [[log_ratio(a, b) for b in range(_N_STATES)] for a in range(_N_STATES)]
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 1000
) -> DataFrame:
    """Generate synthetic training samples for use when no labelled data is available.

    Ordinary identifiers follow common naming conventions. They use words from up to `max_documents`
    documents, so the model covers the corpus's languages, and from as many draws of common
    programming terms. Random strings are hash digests in common key encodings.
    """
    seeds = documents.sparkSession.range(max_documents, numPartitions=1)
    sampled = bounded_sample(
        documents.select("doc_id", "text"), "doc_id", max_documents
    )
    word_lists = union_by_name(
        sampled.selectExpr(
            "xxhash64(doc_id) AS id",
            "regexp_extract_all(lower(text), '[a-z]{2,30}', 0) AS words",
        ),
        seeds.selectExpr("id", f"{string_array_literal(_CODE_WORDS)} AS words"),
    )
    with_styles = word_lists.selectExpr(
        "*", f"explode(sequence(1, {len(_NAMING_STYLES)})) AS style"
    )
    name_parts = with_styles.selectExpr(
        "style",
        "shiftrightunsigned(xxhash64(id), 12) AS n",
        *(
            f"get(words, pmod(hash(id, style, '{name}'), greatest(size(words), 1))) AS {name}"
            for name in "abc"
        ),
    )
    digests = seeds.selectExpr(
        "id", f"explode(sequence(1, {len(_KEY_STYLES)})) AS style"
    )
    digests = digests.selectExpr(
        "style", "unhex(sha2(concat_ws(' ', id, style), 256)) AS bytes"
    )
    return union_by_name(
        name_parts.selectExpr(
            f"elt(style, {', '.join(_NAMING_STYLES)}) AS text", "false AS is_random"
        ),
        digests.selectExpr(
            f"elt(style, {', '.join(_KEY_STYLES)}) AS text", "true AS is_random"
        ),
    )


def _to_markov_states(text: str) -> str:
    return f"transform(split({text}, ''), letter -> instr('{ALPHABET}', letter))"
