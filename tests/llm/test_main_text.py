"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import time

import pytest

from ledgerflow.llm.main_text import main_text

STORY = ["The council voted on Monday to rebuild the old bridge, which has been closed to traffic since the flood in March.",
         "Work is to begin in the autumn and will take two years, according to the engineers who presented the plan.",
         "Residents welcomed the decision but asked for a ferry until then, since the detour takes most of them an hour."]
BODY = "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<div><ul>" + "".join(f'<li><a href="/{n}">{n}</a></li>' for n in ("Home", "News", "Sport", "Weather", "About us")) + "</ul></div>"
END = "<div>© 2025 The Valley Post</div>"


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<div>{BODY}</div>{END}</body>",
    f"<html><body>{MENU}{BODY}{END}</body></html>",
    f"{MENU}<div>{BODY}</div>{END}",
    f"<body><form action='/p'>{MENU}<article>{BODY}</article>{END}</form></body>",
    f"<body><form action='/p'>{MENU}<div>{BODY}</div>{END}</form></body>",
    f"<body><header><article>{BODY}</article></header>{END}</body>",
    f"<body>{MENU}<main>{BODY}<form><label>Your e-mail</label></form></main>{END}</body>",
    f"<body>{MENU}<table><tr><td>{BODY}</td></tr></table>{END}</body>"])
def test_only_the_story_is_kept(page):
    assert main_text(page) == " ".join(STORY)


def test_a_headline_belongs_to_the_text():
    assert main_text(f"<body>{MENU}<h1>Bridge to be rebuilt</h1>{BODY}{END}</body>") == " ".join(["Bridge to be rebuilt", *STORY])


def test_pages_without_prose_are_empty():
    for page in (None, "", "<body></body>", "<form><label>Name</label><input><button>Log in</button></form>"):
        assert main_text(page) == ""


def test_deep_nesting_takes_linear_time():
    start = time.perf_counter()
    assert main_text("<div>" * 20_000 + BODY + "</section></div>" * 20_000) == " ".join(STORY)
    assert time.perf_counter() - start < 10
