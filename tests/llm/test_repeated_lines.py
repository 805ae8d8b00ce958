"""Repeated lines count by their length."""

from cinespark.llm.quality_cascade import RULES, Page


def test_a_short_line_may_come_twice():
    rejects = {rule.name: rule.rejects for rule in RULES}["repeated_lines"]
    story = " ".join(f"word{k}" for k in range(120))
    assert not rejects(Page(f"Read on\n{story}\nRead on".encode()))
    assert rejects(Page(f"{story}\nRead on\n{story}".encode()))
