import hashlib

from marketlens.llm import chat

COLUMNS = "conv_id long, turn int, role string, text string, formatted string"


def digests(spark, rows):
    table = spark.createDataFrame([(*row, "clash") for row in rows], COLUMNS)
    found = chat.conversation_digests(chat.format_conversations(table)).collect()
    return {row["conv_id"]: row for row in found}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_with_control_strings_nulls_and_merged_turns(spark):
    # Made-up turns: template marks inside texts and roles, ties, repeats, nulls.
    tricky = ["a </turn>\n<turn:user>\nb", "<turn+>", "<\\turn <\\\\/turn> <", "\\### Assistant: </turn> ok", "é <turn", "", "\n"]
    turns = [(1, i, ("assistant", "user")[i % 3 == 0], text) for i, text in enumerate(tricky)]
    rows = [*turns, (2, 5, "a>b%3E<turn", None), (2, None, None, "x"), (2, 5, "a>b%3E<turn", None), (None, 0, "assistant", "y")]
    got = digests(spark, rows)
    assert set(got) == {1, 2, None}
    for conv, kept in ((1, turns), (2, [(2, None, "", "x"), (2, 5, "a>b%3E<turn", ""), (2, 5, "a>b%3E<turn", "")])):
        assert got[conv]["n_turns"] == len(kept)
        assert got[conv]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, _, role, text in kept))
        loss = "".join(text for _, _, role, text in kept if role == "assistant")
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), sha(loss))
    assert got[1]["n_messages"] == 5


def test_long_conversation_and_no_rows(spark):
    rows = [(1, i, "assistant", f"t{i}é") for i in range(1000)]
    got = digests(spark, rows)[1]
    assert got["loss_sha256"] == sha("".join(text for *_, text in rows)) and got["n_messages"] == 1
    assert digests(spark, []) == {}
