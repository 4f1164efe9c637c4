"""Preference pairs from small conversations made up for the test."""

from __future__ import annotations

from copyaudit.llm.preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, prompt string"


def test_prompt_is_the_longest_common_run_of_turns(spark):
    start = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello", ""), (1, 2, "user", "Name a colour", "")]
    chosen = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "Red", ""), (2, 0, "user", None, ""),
                                    (3, 0, "user", "alone", ""), (None, 0, "user", "lost", "")], SCHEMA)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "No", ""), (1, 4, "user", "Why?", ""),
                                      (2, 0, "user", None, "")], SCHEMA)
    rows = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    first = rows[1]
    assert first.common_turns == 3
    assert first.prompt == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                            "<|im_start|>user\nName a colour<|im_end|>\n")
    assert "".join(s.text for s in first.chosen) == "<|im_start|>assistant\nRed<|im_end|>\n"
    assert [s.text for s in first.rejected if s.learn] == ["No<|im_end|>"]
    assert rows[2].common_turns == 1 and rows[2].chosen == rows[2].rejected == []
    assert rows[3].common_turns == 0 and rows[3].prompt == "" and rows[3].rejected == []
    assert set(rows) == {1, 2, 3}
    assert preference_pairs(chosen.limit(0), rejected.limit(0)).count() == 0
