"""Templates for common public licences and their standard notices, as (label, template) pairs."""

_HOLDER = '<<var;name="holder";words=1-20>>'

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included
in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER}
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
any purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<var;name="bullet";words=0-1>> Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. <<var;name="bullet";words=0-1>> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
<<var;name="bullet";words=0-1>> Neither the name of {_HOLDER} nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""

_GRANT = """
<<var;name="verb";match="licensed|licenced|released|distributed|published|available">> under
<<beginOptional>>the terms of<<endOptional>> <<var;name="article";match="|the|a|an">>
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {family}
General Public License as published by the Free Software Foundation,
<<beginOptional>>either<<endOptional>> version {version}
"""

# GNU licence families and versions, and the full names of the Creative Commons terms.
_GNU = (
    ("gpl", "", "2.0"),
    ("gpl", "", "3.0"),
    ("lgpl", "Lesser", "2.1"),
    ("lgpl", "Lesser", "3.0"),
    ("agpl", "Affero", "3.0"),
)
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _version_tag(version: str) -> str:
    variants = dict.fromkeys([version, version.removesuffix(".0")])
    phrases = "|".join(
        f"{prefix}{v}" for v in variants for prefix in ("", "v", "v ", "version ")
    )
    return f'<<var;name="version";match="{phrases}">>'


def _gnu_templates(name: str, family: str, version: str) -> list[tuple[str, str]]:
    title = f'<<var;name="title";match="{name}|{family} General Public License">>'
    notice = (
        f"{_GRANT} <<beginOptional>>GNU<<endOptional>> {title} {_version_tag(version)}"
    )
    header = _GNU_HEADER.format(family=family, version=version.removesuffix(".0"))
    return [(f"{name}-{version}", notice), (f"{name}-{version}", header)]


def _creative_commons_notice(code: str, terms: str) -> str:
    return (
        f'{_GRANT} <<var;name="title";match="CC {code}|Creative Commons {terms}">> 4.0'
    )


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT} MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", f"{_GRANT} Apache License, {_version_tag('2.0')}"),
    (
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_version_tag('2.0')}",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *(template for licence in _GNU for template in _gnu_templates(*licence)),
    *(
        (f"cc-{c}-4.0", _creative_commons_notice(c, t))
        for c, t in _CREATIVE_COMMONS.items()
    ),
)

# Phrases that mention a licence without necessarily granting it.
MENTIONS = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)
