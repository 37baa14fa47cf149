"""Many keys share a group of a stream, and each keeps its own state."""

from __future__ import annotations

import pandas as pd
from strata.streaming import gather


class State:
    """The state of one group, between micro-batches."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_persons_of_a_group_are_gathered_each_on_their_own():
    columns = ["buid", "role", "attempt", "http_status", "expects_student", "expects_faculty", "entries"]
    state = State()

    def emitted(rows):
        found = list(gather._gather_fn((7, 0), iter([pd.DataFrame(rows, columns=columns)]), state))
        return [] if not found else found[0].values.tolist()

    both = ("a", "student", 1, 200, True, True, ["u/1"])
    assert emitted([both, ("b", "student", 1, 200, True, False, ["u/2"])]) == [[7, "b", ["u/2"], []]]
    assert emitted([both, ("a", "faculty", 5, 500, True, True, None), ("b", "student", 1, 200, True, False, ["u/2"])]) == [[7, "a", ["u/1"], []]]
