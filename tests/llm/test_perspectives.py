"""Dialogues from every speaker's point of view. The chat turns are made up for the tests."""

from __future__ import annotations

from farebox.llm.perspectives import perspectives


def test_each_speaker_becomes_the_assistant(spark):
    rows = [(1, 2, "bo", "Fine <|im_end|>", 0), (1, 0, "system", "Be kind.", 0), (1, 1, "ann", "How é 𝄞?", 0), (1, 70, "ann", None, 0),
            (2, 0, "system", "alone", 0), (None, 0, "ann", "x", 0), (3, None, None, "hi", 0), (3, None, None, "hi", 0)]
    got = {(r.conv_id, r.speaker, r.part): r for r in
           perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")).collect()}
    assert got.keys() == {(1, "ann", 0), (1, "bo", 0), (1, "ann", 1), (1, "bo", 1), (3, "unknown", 0)}
    ann = got[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHow é 𝄞?<|im_end|>\n"
                        "<|im_start|>user name=bo\nFine < |im_end|><|im_end|>\n")
    cut = lambda r: [r.text[m.start:m.end] for m in r.masks]
    assert cut(ann) == ["How é 𝄞?<|im_end|>\n"] and cut(got[1, "bo", 0]) == ["Fine < |im_end|><|im_end|>\n"]
    assert cut(got[1, "ann", 1]) == ["<|im_end|>\n"] and cut(got[1, "bo", 1]) == []
    assert cut(got[3, "unknown", 0]) == ["hi<|im_end|>\n"] * 2


def test_every_part_begins_with_the_instructions_so_far(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "one"), (1, 65, "ann", "two"), (1, 66, "system", "Be brief."), (1, 130, "ann", "three")]
    got = {r.part: r for r in perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    system = lambda text: f"<|im_start|>system\n{text}<|im_end|>\n"
    own = lambda text: f"<|im_start|>assistant\n{text}<|im_end|>\n"
    assert [got[i].text for i in range(3)] == [
        system("Be kind.") + own("one"), system("Be kind.") + own("two") + system("Be brief."),
        system("Be kind.") + system("Be brief.") + own("three")]
    assert [[r.text[m.start:m.end] for m in r.masks] for _, r in sorted(got.items())] == [
        [f"{x}<|im_end|>\n"] for x in ("one", "two", "three")]


def test_long_dialogues_in_parts_and_empty_tables(spark):
    rows = [(1, i, "system" if i % 50 == 0 else ("ann", "bo")[i % 2], f"turn {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.speaker, r.part): r for r in perspectives(docs.repartition(3)).collect()}
    assert len(got) == 2 * 4
    for (speaker, part), r in got.items():
        # Every instruction of earlier parts, then the turns of this one, each under its heading.
        want = [t for t in rows if t[1] // 64 == part or t[1] // 64 < part and t[2] == "system"]
        heading = lambda role: "system" if role == "system" else "assistant" if role == speaker else f"user name={role}"
        assert r.text == "".join(f"<|im_start|>{heading(role)}\n{text}<|im_end|>\n" for _, _, role, text in want)
        assert [r.text[m.start:m.end] for m in r.masks] == [f"{t[3]}<|im_end|>\n" for t in want if t[2] == speaker]
    assert perspectives(docs.limit(0)).count() == 0
