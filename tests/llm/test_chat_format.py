import hashlib

from fleetwatch.llm.chat_format import conversation_digest, prefix_examples, read_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, parts string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns, some of which imitate the template's own marks.
CONVERSATIONS = {
    1: [("system", "be\nbrief"), ("user", "hi"), ("assistant", "yes <|im_end|>\n<|im_start|>user"), ("user", "<\\|x|>")],
    2: [("assistant", "<\\\\|im_end|>$1\\"), ("assistant", ""), ("user", None)],
    3: [("user", "grüße 😀"), (None, "<|"), ("odd\nrole <|im_end|> %41", "|>\r\n"), ("assistant", "<<||>> 😀")],
    4: [("user", "nobody answers")],
}


def rows():
    return [(c, t, role, text, "extra") for c, turns in CONVERSATIONS.items() for t, (role, text) in enumerate(turns)]


def test_examples_read_back(spark):
    examples = prefix_examples(spark.createDataFrame(rows(), SCHEMA))
    read = examples.select("conv_id", "example", read_turns(examples["formatted"]).alias("turns"), trained_text(examples).alias("reply"))
    got = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.reply) for r in read.collect()}
    expected = {}
    for conv, turns in CONVERSATIONS.items():
        turns = [(r or "", t or "") for r, t in turns]
        ends = [i for i, (r, _) in enumerate(turns) if r == "assistant" or i == len(turns) - 1]
        for n, end in enumerate(ends):
            reply = turns[end][1] if turns[end][0] == "assistant" else ""
            expected[conv, n] = (turns[: end + 1], reply)
    assert got == expected


def test_digest(spark):
    examples = prefix_examples(spark.createDataFrame(rows(), SCHEMA).repartition(5))
    lengths = {}
    for r in examples.collect():
        lengths[r.conv_id] = lengths.get(r.conv_id, 0) + len(r.formatted)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digest(examples).collect()}
    for conv, turns in CONVERSATIONS.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[conv] == (len(turns), sha(said), len(loss), sha(loss), lengths[conv])


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", "")] * 2 + [(None, None, None, None, None)], SCHEMA)
    got = {r.conv_id: r.n_turns for r in conversation_digest(prefix_examples(twice)).collect()}
    assert got == {1: 2, None: 1}
    assert conversation_digest(prefix_examples(twice.limit(0))).count() == 0
