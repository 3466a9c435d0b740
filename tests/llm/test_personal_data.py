import re

from larder.llm.personal_data import SpanClassifier, find_personal_data, fixed_spans, mask_personal_data

# Made-up personal data.
TEXTS = [
    "mail ann.lee@example.com, call +1 (555) 010-9999 or see 10.0.0.255.", "a@b.c_d@e.f x@@y.z q@r.s.@t.u é@x.y %@1.2.3.4",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.2.3 0001.02.3.4", "4111 1111 1111 1111- 4111-1111-1111-1112 +12345678901 +1 ()() 2", "", "no data",
]


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_fixed_formats_equal_plain_patterns():
    for text in TEXTS:
        assert fixed_spans(text) == plain(text), text
    assert fixed_spans("7" * 200_000 + "a" * 200_000) == []


def test_further_spans_and_masking(documents):
    secret = "0123456789abcdef" * 3
    rows = [(i, t, "a") for i, t in enumerate(TEXTS)] + [(10, None, "a"), (11, f'üü token = "{secret}" end', "a")]
    found = {r.doc_id: r for r in find_personal_data(documents(rows)).collect()}
    assert [tuple(s) for s in found[11].further] == [("secret", 12, 60)]
    assert found[10].fixed == found[10].further == []
    masked = {r.doc_id: r for r in mask_personal_data(documents(rows)).collect()}
    assert masked[0].text == "mail [EMAIL], call [PHONE] or see [IP]."
    assert masked[11].text == 'üü token = "[SECRET]" end' and masked[11].n_chars == len(masked[11].text)
    assert (masked[5].text, masked[10].text) == ("no data", None)


def test_ordinary_text_is_no_personal_data(prose):
    # Made-up identifiers in made-up prose, as a fitted classifier meets them.
    learned = [f'{prose(9, i)} token = "{i:040x}" {prose(5, i)} {9807915762804490 + i * i} end' for i in range(10**6, 10**6 + 300)]
    for texts in ([], learned):
        model = SpanClassifier(texts)
        kinds = lambda text: [kind for kind, *_ in model.spans(text, fixed_spans(text))]
        for text in ("see https://example.com/2024/01/15/some-long-article-slug-here now", "ISBN 978-3-16-148410-0", "2019 2020 2021 2022",
                     "archive/2024/01/some-very-long-article-title", "class my-component-name-with-words2", "the number 9807915762804490 is"):
            assert kinds(text) == [], text
        for text, kind in (('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "secret"), ("account number 1234 5678 9012 3457", "account"),
                           ("my account: 123456789012", "account"), ("ann [at] example [dot] com", "written_email"), ("ssn 123-45-6789", "national_id")):
            assert kinds(text) == [kind], text
