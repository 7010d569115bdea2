"""Chat formatting, languages, surrogates and page text."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from searchlens.llm import chat, language, pages, surrogates

#: Made up for the test: texts that imitate or break control strings.
HOSTILE = ["\\", "<|end|>", "\\<|turn|>user<|text|>hi", "<\\|", "a\\\\|b<", "", None, "$1 \\$ \n", "<|", "|>é"]


def test_any_text_reads_back_from_the_formatted_chat(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(HOSTILE)] + [(2, None, None, "x"), (None, 1, "user", "y")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    done = chat.format_chat(turns).select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("read"),
        chat.read_learned(F.col("formatted"), F.col("loss_runs")).alias("learned"),
    )
    found = {r.conv_id: r for r in done.collect()}
    assert [t.text for t in found[1].read] == [t or "" for t in HOSTILE]
    assert found[1].learned == "".join(t or "" for t in HOSTILE[1::2])
    assert [tuple(t) for t in found[2].read] == [("", "x")]
    assert [tuple(t) for t in found[None].read] == [("user", "y")]


def test_layouts_in_one_file_give_the_same_turns(spark, scratch):
    lines = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a"}',
        '{"instruction": "q", "output": "a"}',
        '{"prompt": "q", "unknown": 1}',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/chats")
    found = chat.canonical_turns(spark.read.json(f"{scratch}/chats")).collect()
    turns = {r.layout: [tuple(t) for t in r.turns] for r in found}
    same = [("user", "q"), ("assistant", "a")]
    assert turns == {"messages": same, "exchange": same, "prompt": same, "instruction": same, None: []}


def test_tables_with_a_row_per_turn_are_known_by_their_fingerprint():
    fields = {"conv_id", "turn", "role", "text"}
    assert chat.layout_of_rows(fields).name == "turns"
    assert chat.layout_of_rows(fields | {"prompt", "lang", "messages.role"}).name == "turns"
    assert chat.layout_of_rows(fields - {"role"}) is None
    assert len({chat.fingerprint(x.paths) for x in chat.LAYOUTS}) == len(chat.LAYOUTS)


def test_subwords_of_long_texts_are_counted_in_stretches(monkeypatch):
    text = "Über the hills and far away ".encode() * 50
    whole = language.subword_counts(text)
    assert whole.sum() == len(language.subwords(text))
    monkeypatch.setattr(language, "STRETCH_BYTES", 100)
    parts = language.subword_counts(text)
    # Each cut adds two boundaries, that is, a few subwords.
    assert abs(parts - whole).sum() <= 14 * (len(text) // 100 + 1)


def test_languages_of_held_out_texts(documents):
    vocabulary = {"aa": "the thing with that other", "bb": "der nicht schon über auch", "cc": "это который был них"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(vocabulary[x].split(), k=12)), x) for i in range(300) for x in [sorted(vocabulary)[i % 3]]]
    docs = documents([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "the", None)])
    model = language.fit_languages(docs.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.fit_languages(documents([])) is None
    assert [r.lang_pred for r in language.predict(documents([(1, "word")]), None).collect()] == ["und"]


def test_surrogates_keep_kind_distinctness_and_coreference(documents):
    # All persons, numbers and tokens are made up for the test.
    texts = [
        "Mrs. Ada Byron (ada@mail.test, +1 (743) 555-3824) met Mr. Byron. Call 743-555-3824!",
        "г-жа Анна Петрова, 10.1.2.3 and 10.1.2.4; card 4111 1111 1111 1111, ADA@mail.test",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
        None,
        "",
        "version 2.0, in 1999",
    ]
    docs = documents(enumerate(texts))
    found = {r.doc_id: r for r in surrogates.replace_entities(docs, b"key").collect()}
    again = {r.doc_id: r.text for r in surrogates.replace_entities(docs, b"key").collect()}
    assert {i: r.text for i, r in found.items()} == again
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    new = {i: list(surrogates.find_entities(found[i].text)) for i in range(3)}
    old = {i: list(surrogates.find_entities(texts[i])) for i in range(3)}
    mapping = {}
    for i in range(3):
        assert [e[2] for e in new[i]] == [e[2] for e in old[i]]
        for a, b in zip(old[i], new[i], strict=True):
            assert mapping.setdefault(a[2:4], b[3]) == b[3]
            assert a[3] not in found[i].text.lower()
    assert len(set(mapping.values())) == len(mapping)
    given = mapping["given", "ada"].title()
    assert given in surrogates.GIVEN_NAMES["latin", "f"]
    card = mapping["card", "4111111111111111"]
    assert surrogates._check_digit(card[:-1]) == card[-1]


def test_secrets_and_phones_are_found_in_any_spelling(documents):
    # All secrets and numbers are made up for the test.
    secrets = {
        "password: correcthorsebattery": "correcthorsebattery",
        "PASSWORD=correcthorse": "correcthorse",
        "export API_KEY='abcdefghij'": "abcdefghij",
        "reach me at +15551234567 now": "5551234567",
        "Berlin 030 1234567": "1234567",
        "+49 151 12345678": "12345678",
        "Call 5551234567": "5551234567",
    }
    found = surrogates.replace_entities(documents(enumerate(secrets)), b"key").collect()
    assert [r.doc_id for r in found if r.n_replaced != 1] == []
    assert all(list(secrets.values())[r.doc_id] not in r.text for r in found)
    for plain in ("in 1999 2000", "3.0123456789", "id 1700000000", "on 01.02.2020"):
        assert list(surrogates.find_entities(plain)) == []


def test_later_mentions_of_a_name_are_the_same_person():
    # The person is made up for the test.
    text = "Kohls dog barks. Mrs Anna Kohl called (kohl@mail.test). Kohl said ANNA KOHL and Kohlrabi."
    found = [(text[a:b], kind, entity) for a, b, kind, entity, _ in surrogates.find_entities(text)]
    assert found == [
        ("Kohl", "surname", "kohl"),
        ("Anna", "given", "anna"),
        ("Kohl", "surname", "kohl"),
        ("kohl@mail.test", "email", "kohl@mail.test"),
        ("Kohl", "surname", "kohl"),
        ("ANNA", "given", "anna"),
        ("KOHL", "surname", "kohl"),
    ]


def test_a_title_may_end_a_sentence():
    text = "I went to see the Dr. He said I should rest. He was kind."
    assert surrogates.find_entities(text) == []
    named = "We met Mrs Anna Kohl. She left. Dr. Weber. They waited for Weber."
    assert [named[a:b] for a, b, *_ in surrogates.find_entities(named)] == ["Anna", "Kohl", "Weber", "Weber"]


def test_introduced_names_and_accounts(documents):
    # The person and the account are made up for the test; the account number is a public example.
    texts = ["Hello, my name is John Smith. Yours, John", "Pay to GB82 WEST 1234 5698 7654 32 today", "Part AB12 3456 7890 1234 fits"]
    new = [r.text for r in sorted(surrogates.replace_entities(documents(enumerate(texts)), b"key").collect())]
    given = new[0].split()[4]
    assert "John" not in new[0] and "Smith" not in new[0] and new[0].endswith(f"Yours, {given}")
    account = new[1].removeprefix("Pay to ").removesuffix(" today")
    assert account != texts[1][7:-6] and [len(x) for x in account.split()] == [4, 4, 4, 4, 4, 2]
    found = [e for e in surrogates.find_entities(new[1]) if e[2] == "account"]
    assert len(found) == 1 and found[0][3].startswith("GB")


def test_long_texts_without_spaces_take_linear_time():
    start = time.process_time()
    for text in ("a" * 1_000_000, "a.b-" * 250_000, "A1" * 500_000, "7" * 1_000_000, "Dr" * 500_000):
        assert surrogates.find_entities(text) == []
    assert time.process_time() - start < 10


def test_colliding_surrogates_are_drawn_again(spark):
    names = [("given", f"name{i}", "f") for i in range(60)]
    found = surrogates.assign_surrogates(spark.createDataFrame(names, "kind string, entity string, gender string"), b"k").collect()
    assert len(found) == len({r.surrogate for r in found}) == 60


ARTICLE = "<article><h1>Title &amp; more</h1><p>First <b>line<br>two<p>Second\n  one</p><div class='comments'>Nice!</div></article>"


def _text_of(html):
    return pages.main_text(pages.blocks_of(html))


def test_articles_are_found_in_open_heads_forms_and_layouts():
    article = "<article><p>The whole story</p><form>Vote</form></article>"
    wrappers = [
        "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
        "<head><title>T</title>{}",
        "<title>T</title><body><form action=/>{}</form></body>",
        "<body><div class='right-sidebar'>{}</div></body>",
    ]
    for wrapper in wrappers:
        assert _text_of(wrapper.format(article)) == "The whole story"
    beside = "<div class='sidebar'><article>Another story</article></div><aside><article>Third</article></aside>"
    assert _text_of(article + beside) == "The whole story"


def test_odd_markup_takes_linear_time():
    start = time.process_time()
    deep = "<div>" * 50_000 + "inside" + "</div></b>" * 50_000
    assert [_text_of(x) for x in (deep, "<p>text " + "<a " * 200_000, "<p>a < b")] == ["inside", "text", "a < b"]
    assert time.process_time() - start < 20
    assert _text_of("<article><p>The formula <math><mi>x</mi></math> holds</article>") == "The formula x holds"


def test_main_text_leaves_out_what_surrounds_it(spark):
    menu = "<nav><a href=/>Home</a></nav><div class='top-ad'>Buy</div><form>Mail <input></form><footer>&copy; us</footer>"
    shell = "<html><head><title>T</title><script>var t='</p>';</script></head><body>{}</body></html>"
    notice = "<div>We use small files to make this site work for you</div>"
    rows = [
        (1, "http://a.test/1", shell.format(menu + ARTICLE)),
        (2, "http://b.test/1", shell.format(f"{notice}<div>Only here stands this text</div>")),
        (3, "http://b.test/2", shell.format(f"{notice}<p>Another page</p><p>with two blocks</p>")),
        (4, "http://b.test/3", None),
        (5, None, ""),
        (5, None, ""),
    ]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6
    assert texts == {
        1: "Title & more\n\nFirst line two\n\nSecond one",
        2: "Only here stands this text",
        3: "Another page\n\nwith two blocks",
        4: "",
        5: "",
    }
    assert all(r.n_chars == len(r.text) for r in found)


def test_repetition_decides_alike_in_one_part_and_in_many(spark):
    rng = random.Random(5)
    story = [[" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(3)] for _ in range(40)]
    notice = "We store small files on your machine to count visits"
    licence = "You may copy this text if you name the people who wrote it"
    menu = "All stories of the week and of the month before"
    rows, expected = [], {}
    for i, blocks in enumerate(story):
        own = story[0] if i % 4 == 0 else blocks
        quoted = [*own, licence] if i % 4 == 1 else own
        body = "".join(f"<p>{b}</p>" for b in quoted)
        # Every other page has no article element, so that only repetition tells its menu from its text.
        page = f"<main><p>{notice}</p>{body}</main>" if i % 2 else f"<div>{menu}</div><div>{body}</div>"
        rows.append((i, f"http://a.test/{i}", page))
        expected[i] = "\n\n".join(quoted)
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for part_bytes in (pages.PART_BYTES, 600):
        assert {r.page_id: r.text for r in pages.extract_text(table, part_bytes=part_bytes).collect()} == expected
    assert pages.extract_text(table.limit(0)).count() == 0
