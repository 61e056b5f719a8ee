"""Pure-Python reference pseudonymizer that checks each candidate substring for every PII type."""

import hashlib
import ipaddress
import re
import unicodedata
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import cache

DATE_FORMATS = """%Y-%m-%d|%Y/%m/%d|%d.%m.%Y|%-d.%-m.%Y|%m/%d/%Y|%d/%m/%Y|%-m/%-d/%Y|%-d/%-m/%Y\
|%-d %B %Y|%B %-d, %Y""".split(
    "|"
)
NATIONAL_LENGTHS = {"1": 10, "33": 9, "44": 10, "45": 8}


class ReferencePseudonymizer:
    def __init__(self, key: str):
        self._key = key

    def text(self, text: str) -> tuple[str, list[str]]:
        """Return the pseudonymized text and the PII type of each match."""
        parts = re.split(r"([\w.%+'-]+@(?:[\w-]+\.)+[A-Za-z]{2,})", text)
        pii_types = []
        for i, part in enumerate(parts):
            matches = (
                [(0, len(part), "email", self.email(part))]
                if i % 2
                else self._finds(part)
            )
            for start, end, _, pseudonym in reversed(matches):
                parts[i] = parts[i][:start] + pseudonym + parts[i][end:]
            pii_types += [pii_type for _, _, pii_type, _ in matches]
        return "".join(parts), pii_types

    def _finds(self, text: str) -> tuple:
        matches = [
            (start, end, pii_type, pseudonym)
            for start in (
                m.start() for m in re.finditer("(?<![0-9A-Za-z])[0-9A-Z+(]", text)
            )
            if re.search(r"\d", text[start : start + 12])
            for end in range(start + 1, min(start + 45, len(text)) + 1)
            for pii_type in ("iban", "card", "ssn", "ip", "phone", "date")
            if self._stands_apart(
                pii_type, text[max(start - 2, 0) : start], text[end : end + 2]
            )
            if (pseudonym := getattr(self, pii_type)(text[start:end]))
        ]

        @cache
        def maximize_coverage(max_end: int) -> tuple:
            candidates = [(0, 0, ())]
            for match in (match for match in matches if match[1] <= max_end):
                coverage, _, selected = maximize_coverage(match[0])
                candidates.append(
                    (coverage + match[1] - match[0], match[1], (*selected, match))
                )
            return max(candidates)

        return maximize_coverage(len(text))[2]

    @staticmethod
    def _stands_apart(pii_type: str, before: str, after: str) -> bool:
        if pii_type == "ip" and (
            re.fullmatch(r"\d\.", before) or re.match(r"\.\d", after)
        ):
            return False
        return not re.match("[0-9A-Za-z]", after) or (
            pii_type == "date" and re.match(r"T\d", after)
        )

    def permute(
        self, pii_type: str, numerals: list, radices: list, tweak: str = ""
    ) -> list[int]:
        def digest(*parts: object) -> str:
            return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

        state = list(numerals)
        for round_num in range(1, 11):
            inputs = (
                ",".join(map(str, part))
                for part in (radices, state[1 - round_num % 2 :: 2])
            )
            seed = digest(self._key, pii_type, tweak, round_num, *inputs)
            for i in range(round_num % 2, len(state), 2):
                state[i] = (state[i] + int(digest(seed, i)[:15], 16)) % radices[i]
        return state

    def _digits(self, pii_type: str, text: str, tweak: str) -> str:
        digits = list(map(int, re.findall(r"\d", text)))
        permuted = iter(self.permute(pii_type, digits, [10] * len(digits), tweak))
        return re.sub(r"\d", lambda _: str(next(permuted)), text)

    def card(self, value: str) -> str | None:
        def is_luhn_valid(number: str) -> bool:
            digits = enumerate(re.findall(r"\d", number)[::-1])
            return (
                sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in digits)
                % 10
                == 0
            )

        group_sizes = [len(group) for group in re.split("[ -]", value)]
        valid_sizes = (
            [4, 4, 4, 4],
            [4, 6, 4],
            [4, 6, 5],
            *([size] for size in range(13, 20)),
        )
        if (
            group_sizes in valid_sizes
            and re.fullmatch(r"(2[2-7]|[3-6])[\d -]+", value)
            and is_luhn_valid(value)
        ):
            payload = value[0] + self._digits("card", value[1:-1], value[0])
            return next(
                filter(
                    is_luhn_valid,
                    (payload + check_digit for check_digit in "0123456789"),
                )
            )

    def iban(self, value: str) -> str | None:
        def compute_checksum(account: str) -> str:
            symbols = (account + value[:2] + "00").replace(" ", "")
            return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in symbols)) % 97:02}"

        compact = value.replace(" ", "")
        valid_formats = compact, " ".join(re.findall(".{1,4}", compact))
        if value in valid_formats and re.fullmatch(
            r"[A-Z]{2}\d\d[0-9A-Z]{11,30}", compact
        ):
            account = self._digits("iban", value[4:], value[:2])
            return (
                value[:2] + compute_checksum(account) + account
                if compute_checksum(value[4:]) == value[2:4]
                else None
            )

    def ssn(self, value: str) -> str | None:
        domains = (
            [area for area in range(1, 900) if area != 666],
            range(1, 100),
            range(1, 10_000),
        )
        with suppress(ValueError):
            if re.fullmatch(r"\d{3}-\d\d-\d{4}", value):
                indices = [
                    domain.index(int(part))
                    for domain, part in zip(domains, value.split("-"))
                ]
                indices = self.permute("ssn", indices, list(map(len, domains)))
                return "{:03}-{:02}-{:04}".format(
                    *(domain[i] for domain, i in zip(domains, indices))
                )

    def ip(self, value: str) -> str | None:
        with suppress(ValueError):
            octets = ipaddress.IPv4Address(value).packed
            domains = [
                (range(10), range(10, 100), range(100, 256))[len(str(n)) - 1]
                for n in octets
            ]
            return ".".join(map(str, self._within("ip", octets, domains)))

    def phone(self, value: str) -> str | None:
        if match := re.fullmatch(
            r"(1[ .-])?((\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})", value
        ):
            return (match[1] or "") + self._digits("phone", match[2], "1")
        for country_code, length in NATIONAL_LENGTHS.items():
            if match := re.fullmatch(
                rf"(\+{country_code}(?: ?\(0\))?)((?:(?: ?\(|\)?[ .-]?)\d)+)", value
            ):
                *groups, last_group = re.findall(r"\d+", match[2])
                prefix_len = sum(map(len, groups))
                if prefix_len < length and 7 <= prefix_len + len(
                    last_group
                ) <= 15 - len(country_code):
                    return match[1] + self._digits("phone", match[2], country_code)

    def date(self, value: str) -> str | None:
        epoch = date(1900, 1, 1)
        for fmt in DATE_FORMATS if re.search(r"\d{4}", value) else ():
            with suppress(ValueError):
                parsed = datetime.strptime(value, fmt.replace("%-", "%")).date()
                if (
                    parsed.strftime(fmt) == value
                    and 0 <= (offset := (parsed - epoch).days) < 270**2
                ):
                    while True:
                        high, low = self.permute(
                            "date", divmod(offset, 270), [270, 270]
                        )
                        candidate = epoch + timedelta(offset := high * 270 + low)
                        if (candidate.day > 12) == (parsed.day > 12):
                            return candidate.strftime(fmt)

    def email(self, value: str) -> str:
        def get_category(codepoint: int) -> str:
            return re.sub("L.", "L", unicodedata.ucd_3_2_0.category(chr(codepoint)))

        def get_alphabet(codepoint: int) -> range:
            low = high = codepoint
            while get_category(codepoint) in ("L", "Nd") and get_category(
                low - 1
            ) == get_category(codepoint):
                low -= 1
            while get_category(codepoint) in ("L", "Nd") and get_category(
                high + 1
            ) == get_category(codepoint):
                high += 1
            return range(low, high + 1)

        local_part, domain = value.split("@")
        codepoints = list(map(ord, local_part))
        permuted = self._within(
            "email", codepoints, list(map(get_alphabet, codepoints)), domain.lower()
        )
        return f"{''.join(map(chr, permuted))}@{domain}"

    def _within(
        self, pii_type: str, numbers, domains: list[range], tweak: str = ""
    ) -> list[int]:
        indices = [domain.index(number) for number, domain in zip(numbers, domains)]
        indices = self.permute(pii_type, indices, list(map(len, domains)), tweak)
        return [domain[i] for i, domain in zip(indices, domains)]
