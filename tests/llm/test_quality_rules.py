from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from regiostat.llm.quality_rules import DEFAULT_RULES, TextFeatures, judge_quality, keep_good, order_rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_figures_equal_a_plain_count():
    texts = ["", " \n\t", "a", "a b c a b c", "été x y\nété x y\n\n \n#|", prose(1) + "\n" + prose(1),
             "x " * 50, "a b a b a b a", "line\rline\nline\rline"]
    for text in texts:
        t = TextFeatures(text.encode())
        assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == plain_figures(text), text


def test_clean_prose_stays_and_junk_goes(table):
    rows = [(1, prose(1)), (2, None), (3, ""), (4, "too short"), (5, prose(2).upper().replace(" ", "!! ")),
            (6, prose(3).replace(" ", " | ")), (7, (prose(4, 20) + "\n") * 9), (8, prose(5, 20_000)), (1, prose(1))]
    docs = table(rows)
    judged = judge_quality(docs, features=("n_words",)).collect()
    assert sorted(r.doc_id for r in judged if r.kept) == [1, 1, 8] and len(judged) == len(rows)
    kept = keep_good(docs.withColumn("kept", F.lit(0)))
    assert kept.columns == [*docs.columns, "kept"] and sorted(r.doc_id for r in kept.collect()) == [1, 1, 8]


def test_clean_texts_in_other_scripts_stay(table):
    words = {
        "Russian": "город река вчера построили новый мост через которую люди идут домой после работы вечером",
        "Greek": "πόλη ποτάμι χθες έχτισαν νέα γέφυρα άνθρωποι πηγαίνουν σπίτι μετά δουλειά βράδυ καιρός",
        "Arabic": "مدينة نهر أمس جديد جسر الناس يذهبون البيت بعد العمل مساء الطقس جميل",
        "Hindi": "शहर नदी कल नया पुल लोग घर जाते काम बाद शाम मौसम सुंदर",
        "Korean": "도시에서 강을 어제 새로운 다리가 사람들은 집으로 일이 끝나고 저녁에 날씨가 좋아서",
        "Chinese": "城市 河流 昨天 建成 新桥 人们 回家 下班 以后 晚上 天气 很好 孩子 学校",
        "Thai": "เมือง แม่น้ำ เมื่อวาน สร้าง สะพาน ใหม่ ผู้คน กลับบ้าน หลัง เลิกงาน ตอนเย็น อากาศ"}
    rng, rows = random.Random(4), []
    for number, (script, known) in enumerate(words.items()):
        unspaced = script in ("Chinese", "Thai")
        parts = ["".join(rng.choices(known.split(), k=15)) if unspaced else rng.choice(known.split()) for _ in range(90)]
        rows.append((number, " ".join([*parts[:40], "BMW", *parts[40:]])))
    loud = prose(9).upper() + " ÄÖÜ"
    endless = " ".join(prose(i, 30).replace(" ", "") for i in range(60)) + " 城市"
    judged = judge_quality(table([*rows, (50, loud), (51, endless)])).collect()
    assert {r.doc_id: r.rejected_by for r in judged} == dict.fromkeys(range(len(rows))) | {50: "shouting", 51: "word_length"}


def test_order_changes_cost_but_no_verdict(table):
    docs = table([(i, prose(i) if i % 3 else "few words") for i in range(30)])
    assert sorted(order_rules(docs)) == sorted(r.name for r in DEFAULT_RULES)
    ways = [judge_quality(docs, rules).select("doc_id", "kept") for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1])]
    assert sorted(ways[0].collect()) == sorted(ways[1].collect())


def test_empty_table(table):
    assert judge_quality(table([])).count() == 0
