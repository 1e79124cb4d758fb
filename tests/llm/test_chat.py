"""Chat formatting; all turns are made up for the tests."""

import hashlib

from meridian.llm.chat import canonical_turns, conversation_digests, format_turns, read_turns


def turns_of(frame):
    return [(r.conv_id, r.turn, r.role, r.text) for r in frame.orderBy("conv_id", "turn", "role", "text").collect()]


def test_layouts_become_the_same_turns(spark):
    messages = spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yes")], "other")],
                                     "id long, messages array<struct<role:string,content:string>>, layout string")
    exchanges = spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yes")])],
                                      "id long, conversations array<struct<`from`:string,value:string>>")
    instruction = spark.createDataFrame([(1, "hi", None, "yes")], "id long, instruction string, input string, output string")
    prompt = spark.createDataFrame([(1, "hi", "yes", 3)], "id long, prompt string, response string, turn int")
    for records in (messages, exchanges, instruction, prompt):
        assert turns_of(canonical_turns(records, "id")) == [(1, 0, "user", "hi"), (1, 1, "assistant", "yes")]


def test_turn_rows_keep_their_roles(spark):
    rows = spark.createDataFrame([(1, 0, "human", "hi"), (1, 1, "model", "yes"), (1, 2, None, "")], "id long, n long, role string, text string")
    assert turns_of(canonical_turns(rows, "id", "n")) == [(1, 0, "human", "hi"), (1, 1, "model", "yes"), (1, 2, "", "")]


def test_each_row_is_read_by_its_own_layout(spark):
    mixed = spark.createDataFrame(
        [(1, "add", "1 and 2", "3", None, None), (2, None, None, None, "hi", "yes"), (3, None, None, None, None, None)],
        "id long, instruction string, input string, output string, prompt string, response string")
    rows = canonical_turns(mixed, "id")
    assert turns_of(rows) == [(1, 0, "user", "add\n\n1 and 2"), (1, 1, "assistant", "3"),
                              (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "", "")]
    assert [r.layout for r in rows.filter("conv_id = 3").collect()] == [None]


def test_texts_with_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|turn|><~|text|>", "[~INST] <s> <~~/s>", "a < b [x]", "", None, "é\n\U0001f600 <|end|>\n"]
    rows = spark.createDataFrame([(1, n, "assistant", t) for n, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    formatted = format_turns(canonical_turns(rows, "conv_id", "turn"))
    back = read_turns(formatted).first()
    assert [t.text for t in back.turns] == [t or "" for t in texts]
    assert back.trained == [t or "" for t in texts]
    assert formatted.first().formatted.count("<|turn|>") == len(texts)


def test_long_conversations_odd_rows_and_digests(spark):
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"t{n}") for n in range(600)]
    rows += [(2, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    turns = canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "conv_id", "turn")
    formatted = format_turns(turns)
    assert formatted.filter("conv_id = 1").count() == 3
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    whole = "".join(f"{r[2]}\n{r[3]}\n" for r in rows[:600])
    trained = "".join(r[3] for r in rows[:600] if r[2] == "assistant")
    assert (found[1].n_turns, found[1].turns_sha256) == (600, hashlib.sha256(whole.encode()).hexdigest())
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (3, 2)
    assert conversation_digests(format_turns(turns.limit(0))).count() == 0
