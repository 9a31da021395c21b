"""Secrets in texts: a pattern proposes candidates, a random forest removes false positives.

The forest is trained on labelled findings and then written out as one Spark expression, so texts
are scanned, judged and redacted in place, without exploding or joining them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Letters and digits that would continue a run; those of scripts without spaces, or with attached particles, don't.
WORD_SIGN = r"[\p{L}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ー]]"
# A run of 16 or more letters, digits and base64 signs counts anywhere.
RUN = r"[A-Za-z0-9_+/-]{16,}+"
# After a name that ends in a credential word and an assignment, any value of four or more signs counts.
ASSIGNMENT = (
    r"(?<![A-Za-z0-9_./+-])[A-Za-z0-9_./+-]*?(?i:passw(?:or)?d|passphrase|pass|pwd|secret|token|key|auth|authorization|credentials?|login)"
    r"(?:[0-9_-][A-Za-z0-9_-]*+)?[\"'`\]]{0,2}\s{0,5}(?::=|=>|[=:])\s{0,5}(?:(?i:bearer|basic)\s{1,5})?[\"'`]?")
VALUE = (
    r"(?<=\")[^\"\s]{4,}+(?=\")|(?<=')[^'\s]{4,}+(?=')|(?<=`)[^`\s]{4,}+(?=`)"
    rf"|{RUN}(?=[\p{{Punct}}]*+(?:[^!-~]|$))"
    r"|(?:(?![&,;]\w+[=:])[!-~&&[^\"'`<>]]){3,}(?<![&,;])(?![&,;]\w+[=:])[!-~&&[^\"'`<>.,;:)\]}]]")
# In an address, what stands between the user's name and the host.
ADDRESS, PASSWORD = r"://[^\s/:@\"'<>]*+:", r"[^\s/@\"'<>]++(?=@)"

# The text up to a candidate, and the candidate as the group that took part.
PLACE = rf"(?:{ASSIGNMENT}(?=(?<given>{VALUE}))|{ADDRESS}(?=(?<inner>{PASSWORD}))|(?<![_+/-])(?<!{WORD_SIGN})(?=(?<run>{RUN})(?!{WORD_SIGN})))"
SPLIT = rf"(?s)\G(.*?{PLACE})(\k<given>|\k<inner>|\k<run>)"  # \G: one search to the end, not one from each character

# The most frequent letter pairs of European languages; random strings hold few of them.
LETTER_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi "
    "ri ro ic ne ea ra ce li ch ll be ma si om ur ie ei ue qu ns ai em un nn ss do ad ci la el os lo ge sc au"
)

# Words that placeholders, identifiers and paths are made of.
DICTIONARY = (
    "about account address admin after application archive array before build class client code config content "
    "count create data database date default delete description document domain download error event example "
    "field file first folder format from function group handler header here image index input insert item last "
    "length level library list local login manager message method model module name network number object option "
    "order output package page parent password path place project property public query random read record "
    "request response result sample search secret server service session setting size source start state static "
    "status string system table target template test text this time title token type update user value version "
    "view with word work write your"
)

# Words beside a credential, and words beside strings that only look like one.
CREDENTIAL_WORDS = "key|token|secret|passw(or)?d|pwd|auth|bearer|credentials?|api|login"
HARMLESS_WORDS = "commit|revision|sha|sha1|sha256|md5|checksum|digest|hash|uuid|id|order|invoice|card|phone|isbn|version|build|file|path"
TEST_PATH = r"(?i)(^|[^a-z])(tests?|examples?|samples?|docs?|fixtures?|mocks?)([^a-z]|$)"


def _features(value: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """The forest's inputs for one candidate, the text on either side of it and its document's path."""
    low, size = F.lower(value), F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    pairs, words = LETTER_PAIRS.replace(" ", "|"), DICTIONARY.replace(" ", "|")
    near = lambda text, listed: F.regexp_count(F.lower(text), F.lit(rf"(?<![a-z])({listed})(?![a-z])"))
    return {
        "length": size,
        "kind_changes": (F.length(kinds) - 1) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "common_pairs": F.regexp_count(low, F.lit(f"(?=({pairs}))")) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(40)),
        "dictionary": 1 - F.length(F.regexp_replace(low, words, "")) / size,
        "signs": F.regexp_count(value, F.lit("[^\\p{L}\\p{N}_/+-]")) / size,
        "placeholder": value.rlike(r"^[$%<{(\[]|[({\[]|^[*.xX#?-]+$").cast("int"),
        "slashes": F.regexp_count(value, F.lit("/")),
        # Links, paths, dates and numbers consist of short parts; keys rarely do.
        "longest_part": F.array_max(F.transform(F.split(value, "[/_+-]"), F.length)),
        "in_link": before.rlike("(?i)(?:[a-z]://|www\\.|doi\\.|doi:)[^\\s\"'<>]*$").cast("int"),
        "bases": F.length(F.regexp_replace(low, "[^acgtu]", "")) / size,
        "test_path": F.coalesce(path, F.lit("")).rlike(TEST_PATH).cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$").cast("int"),
        # A password's place in an address says as much as a credential word.
        "credential_words": near(F.concat(before, F.lit(" "), after), CREDENTIAL_WORDS) + before.rlike("://[^\\s/:@]*:$").cast("int"),
        "harmless_words": near(before, HARMLESS_WORDS),
    }


def example_findings(spark: SparkSession, rows: int = 16000) -> DataFrame:
    """Made-up labelled findings: ``value``, ``before``, ``after``, ``path``, ``secret`` (1 or 0).

    No value is a real credential: all come from hashes of row numbers.  Half are secrets (access
    keys, tokens, passwords, also short ones), half are what scanners confuse with them: commit and file hashes,
    card numbers, long words, identifiers, placeholders, and ordinary links, paths, dates and numbers.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda salt, text: F.element_at(F.array(*map(F.lit, text.split("|"))), draw(salt, len(text.split("|"))) + 1)
    hex_ = F.sha2(F.concat(F.lit("value"), F.col("id").cast("string")), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(hex_)), "[+/=\\s]", "")
    pairs, words = (F.array(*map(F.lit, x.split())) for x in (LETTER_PAIRS, DICTIONARY))
    made_of = lambda parts, n, joint: F.array_join(F.transform(
        F.sequence(F.lit(1), n), lambda i: F.element_at(parts, F.pmod(F.xxhash64("id", i), F.size(parts)).cast("int") + 1)), joint)
    word = made_of(pairs, 8 + draw("n", 8), "")
    prose = F.concat(made_of(pairs, 2 + draw("p", 3), ""), F.lit(" "), pick("q", "the|of|with|and|from|is"), F.lit(" "))
    named = F.concat(pick("name", "token|api_key|secret|password|auth_token|key|access key"), pick("is", " = \"| = |=|: |: '"))
    hashed = F.concat(pick("of", "commit|revision|sha1|checksum|md5|uuid|id|file|build"), pick("is", " |: |=| = \""))
    secret_name = F.concat(pick("name", "password|passwd|pwd|secret|token|db_password|login|key"), pick("is", " = \"| = |=|: |: '"))
    short = F.left(mixed, 8 + draw("n", 8))
    signed = F.concat(F.left(mixed, 2 + draw("n", 4)), pick("s1", "#|$|!|&|%|*|@|-"), F.substring(mixed, 12, 3), pick("s2", "!|?|$|^||+"), F.substring(mixed, 20, 4))
    spoken = F.concat(F.initcap(made_of(pairs, 2 + draw("n", 3), "")), 1 + draw("d", 9999), pick("s1", "!|#|$||-x|&7"))
    chosen = F.concat(F.translate(F.initcap(made_of(pairs, 3 + draw("n", 2), "")), "oeai", "0341"), pick("s1", "!|#9|&3-x|7|Pw9|$"))
    little = made_of(pairs, 2 + draw("n", 5), "")
    secrets = [
        (F.concat(F.lit("AKIA"), F.upper(F.left(mixed, F.lit(16)))), prose),
        (F.concat(pick("who", "ghp_|sk-|xoxb-|glpat-"), F.left(mixed, F.lit(36))), prose),
        (F.left(hex_, 32 + 8 * draw("n", 2)), named),
        (F.left(hex_, 16 + draw("n", 12)), named),
        (F.left(mixed, 20 + draw("n", 24)), named),
        (F.left(mixed, 32 + draw("n", 12)), F.concat(prose, named)),
        *((value, secret_name) for value in (short, signed, spoken, chosen)),
    ]
    harmless = [
        (word, prose), (F.upper(word), prose), (F.initcap(word), prose),
        (F.left(F.regexp_replace(hex_, "[a-f]", "7"), F.lit(16)), prose),
        (F.left(hex_, 32 + 8 * draw("n", 2)), hashed),
        (made_of(words, 3 + draw("n", 3), "_"), named), (made_of(words, 3 + draw("n", 4), "/"), prose),
        (F.repeat(pick("x", "x|X|0|-|_|abc|123"), 16 + draw("n", 9)), named), (word, named),
        (little, secret_name), (F.initcap(little), secret_name), (made_of(words, 1 + draw("n", 2), "_"), secret_name),
        (F.concat(1 + draw("d", 99999999), pick("unit", "|||.5|-01-02")), secret_name),
        (F.concat(pick("open", "${|<|{{|%(|os.environ[|get("), F.upper(little), pick("close", "}|)|]")), secret_name),
    ]
    site = F.concat(pick("scheme", "https://|http://|www."), little, pick("tld", ".com|.org|.co.uk|.net|.de"))
    day = F.concat_ws("-", 1990 + draw("y", 40), F.lpad((1 + draw("m", 12)).cast("string"), 2, "0"), F.lpad((1 + draw("d", 28)).cast("string"), 2, "0"))
    slug = F.array_join(F.transform(F.sequence(F.lit(1), 2 + draw("w", 4)), lambda i: F.array_join(F.transform(
        F.sequence(F.lit(1), 2 + F.pmod(F.xxhash64("id", i), F.lit(4)).cast("int")),
        lambda j: F.element_at(pairs, F.pmod(F.xxhash64("id", i, j), F.size(pairs)).cast("int") + 1)), "")), "-")
    number = F.conv(F.left(hex_, F.lit(12)), 16, 10)
    bases = F.translate(F.substring(F.regexp_replace(hex_, "[^0-3]", ""), 1, 16 + draw("n", 16)), "0123", "ACGT")
    parts = F.concat(F.lit("/"), F.translate(slug, "-", "/"))
    ordinary = [  # links, paths, dated names, telephone and article numbers, gene sequences
        (F.concat(F.lit("/"), F.translate(day, "-", "/"), F.lit("/"), slug), site),
        (F.concat(F.lit("/"), slug, F.lit("-"), F.left(number, F.lit(8))), site), (F.concat(parts, F.lit("/"), slug), site),
        (F.concat(F.lit("/s"), F.left(number, F.lit(5)), F.lit("-0"), F.substring(number, 5, 2), F.lit("-"), F.substring(number, 7, 4), F.lit("-"), draw("c", 9)), F.lit("https://doi.org/10.1038")),
        (F.concat(parts, draw("v", 9), F.lit("/"), slug), prose), (F.concat(day, F.lit("-"), slug), prose), (slug, prose),
        (F.concat_ws("-", F.left(number, F.lit(3)), F.substring(number, 4, 3), F.substring(number, 7, 4), draw("x", 9999)), prose),
        (F.concat(F.lit("00"), F.left(number, F.lit(2)), F.lit("-"), F.substring(number, 3, 3), F.lit("-"), F.substring(number, 6, 8)), F.concat(prose, pick("call", "call |tel |phone: |fax "))),
        (bases, prose), (F.lower(bases), prose), (F.upper(F.translate(slug, "-", "_")), prose), (F.translate(slug, "-", "_"), prose),
    ]
    harmless = [*harmless, *ordinary]
    choice = lambda cases, i: reduce(
        lambda other, k: F.when(draw("case", len(cases)) == k, cases[k][i]).otherwise(other), range(1, len(cases)), cases[0][i])
    secret = F.col("id") % 2 == 0
    return spark.range(rows).select(
        *(F.when(secret, choice(secrets, i)).otherwise(choice(harmless, i)).alias(name) for i, name in enumerate(("value", "before"))),
        F.concat(pick("end", "\"| |\n|' "), made_of(pairs, F.lit(3), "")).alias("after"),
        F.when(draw("path", 10) == 0, F.when(secret, "src/main").otherwise("tests/data")).otherwise("src").alias("path"),
        secret.cast("int").alias("secret"),
    )


class SecretForest:
    """A random forest over candidate features, applied as a plain Spark expression."""

    def __init__(self, findings: DataFrame, trees: int = 25, depth: int = 7, seed: int = 7):
        """Train on ``findings`` (see :func:`example_findings`); rows with a null label are ignored."""
        inputs = _features(*(F.coalesce(c, F.lit("")) for c in ("value", "before", "after", "path")))
        self.names = list(inputs)
        rows = findings.where("secret is not null and length(value) > 0").select(F.col("secret").cast("double"), *(v.cast("double").alias(k) for k, v in inputs.items()))
        rows = VectorAssembler(inputCols=self.names, outputCol="features").transform(rows)
        forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5")
        self.trees = [self._read(tree._java_obj.rootNode()) for tree in forest.fit(rows).trees]

    def _read(self, node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return self.names[split.featureIndex()], float(split.threshold()), self._read(node.leftChild()), self._read(node.rightChild())

    def score(self, features: Column) -> Column:
        """Share of trees that call the candidate a secret, from a struct of its features."""

        def vote(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, threshold, low, high = tree
            return F.when(features[name] <= threshold, vote(low)).otherwise(vote(high))

        return reduce(lambda a, b: a + b, map(vote, self.trees)) / len(self.trees)


def secrets(text: Column, path: Column, forest: SecretForest, threshold: float = 0.5) -> Column:
    """Array of the secrets in a text, in order: ``start`` (from 0), ``length``, ``value``, ``score``.

    ``path`` says where the text is from; it may be null.  Null and empty texts give an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    gaps, values = (F.regexp_extract_all(text, F.lit(SPLIT), F.lit(group)) for group in (1, 5))
    parts = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), values.alias("value")),
        F.lit([]).cast("array<struct<start:int,value:string>>"),
        lambda done, x: F.concat(done, F.array(F.struct(
            (F.coalesce(F.try_element_at(done, F.lit(-1))["start"] + F.length(F.try_element_at(done, F.lit(-1))["value"]), F.lit(0))
             + F.length(x["gap"])).alias("start"), x["value"].alias("value")))))
    around = lambda x: (
        F.substring(text, F.greatest(x["start"] - 39, F.lit(1)), F.least(x["start"], F.lit(40))),
        F.substring(text, x["start"] + F.length(x["value"]) + 1, F.lit(25)))
    judged = F.transform(parts, lambda x: F.struct(
        x["start"].alias("start"), x["value"].alias("value"),
        F.struct(*(v.cast("double").alias(k) for k, v in _features(x["value"], *around(x), path).items())).alias("features")))
    scored = F.transform(judged, lambda x: F.struct(
        x["start"], F.length(x["value"]).alias("length"), x["value"], forest.score(x["features"]).alias("score")))
    found = F.filter(scored, lambda x: x["score"] >= threshold)
    return F.when(text.rlike(PLACE), found).otherwise(F.lit([]).cast("array<struct<start:int,length:int,value:string,score:double>>"))


def redacted(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every secret of ``found`` (from :func:`secrets`) replaced by ``mark``."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    joined = F.aggregate(found, state, lambda s, x: F.struct(
        F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("text"),
        (x["start"] + x["length"]).alias("at")), lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, joined).otherwise(text)


def secret_findings(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per secret: ``doc_id``, ``start``, ``length``, ``score``, ``value_sha256``.

    ``findings`` are labelled examples to train on, by default :func:`example_findings`.  The value
    itself is not repeated in the result; its hash tells equal secrets.  A ``source`` column, where
    ``docs`` has one, counts as the text's path.
    """
    forest = SecretForest(example_findings(docs.sparkSession) if findings is None else findings)
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    found = docs.select("doc_id", F.explode(secrets(F.col("text"), path, forest, threshold)).alias("s"))
    return found.select("doc_id", "s.start", "s.length", "s.score", F.sha2("s.value", 256).alias("value_sha256"))
