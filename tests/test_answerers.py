"""Suggested answerers against a plain-Python version, on made-up mails."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from missive.operators.answerers import answerer_suggestions, suggest_answerers
from missive.sources.tables import read_table

COLUMNS = "message_id string, person_id string, subject string, body string"


def plain_suggestions(answers, questions, k, keywords):
    used, total = defaultdict(Counter), Counter()
    for _, person, subject, body in answers:
        for term in {*(subject or "").split(), *(body or "").split()}:
            used[term][person] += 1
            total[term] += 1
    for name, asker, subject, body in questions:
        terms = sorted((total[t], t) for t in {*(subject or "").split(), *(body or "").split()} if total[t] > 1)[:keywords]
        scores, known = Counter(), defaultdict(list)
        for n_answers, term in terms:
            for person, n in used[term].items():
                if person != asker:
                    scores[person] += log(1 + n) * log((len(answers) + 1) / n_answers)
                    known[person].append(term)
        for rank, (person, score) in enumerate(sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:k], 1):
            yield name, rank, person, pytest.approx(score, abs=2e-6), sorted(known[person])


def test_suggestions_equal_brute_force(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(f"word{int(draw.paretovariate(0.6)) % 60}" for _ in range(n))
    answers = [(f"a{i}", f"p{draw.randrange(12)}", text(2), text(8)) for i in range(150)] + [("x", "p1", None, None)]
    questions = [(f"q{i:02}", f"p{draw.randrange(12)}", text(3), text(9)) for i in range(30)]
    questions += [("r1", None, "word1 word2", None), ("r2", "p1", None, ""), ("r3", "p1", "unheard", "of")]
    out = suggest_answerers(spark.createDataFrame(answers, COLUMNS), spark.createDataFrame(questions, COLUMNS), k=3, keywords=4)
    assert [tuple(r) for r in out.orderBy("message_id", "rank").collect()] == list(plain_suggestions(answers, questions, 3, 4))


def test_open_questions_of_the_archive(spark, odd):
    mails = read_table(spark, odd, "mail_archive")
    found = answerer_suggestions(mails)
    assert not found.isEmpty() and found.where("rank > 3 OR person_id IS NULL OR size(terms) = 0").isEmpty()
    assert found.join(mails.selectExpr("reply_to AS message_id"), "message_id", "left_semi").isEmpty()
