"""Passages by which a licence's text is recognised.

Short licences stand here whole but for title and copyright line.  Of long ones it is the notice that authors put
into their files, which the full text repeats in its appendix, or else its opening.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A passage of a licence.

    All ``phrases`` must stand in a text's copy of the passage and none of ``never``, which tell close relatives
    apart.  Phrases are in lower case, with one space between words.
    """

    label: str
    text: str
    phrases: tuple[str, ...]
    never: tuple[str, ...] = ()


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""
MIT_NOTICE = """, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""
MIT_WARRANTY = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_WARRANTY = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_NAMES = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def gnu_notice(work: str, licence: str, version: str) -> str:
    """The notice that the GNU licences ask authors to put into their files."""
    return f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the {licence} as
    published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
    This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {licence} for more details."""


def gnu_template(label: str, work: str, licence: str, version: str) -> Template:
    phrases = (f"{licence.lower()} as published by", f"version {version.replace('.', ' ')}")
    return Template(label, gnu_notice(work, licence, version), phrases)


def free_document(version: str) -> Template:
    text = f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
    Documentation License, Version {version} or any later version published by the Free Software Foundation; with no Invariant
    Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled "GNU
    Free Documentation License"."""
    return Template(f"gfdl-{version}", text, (f"gnu free documentation license version {version.replace('.', ' ')}",))


TEMPLATES = (
    Template(
        "mit",
        MIT_GRANT + MIT_NOTICE + MIT_WARRANTY,
        ("to deal in the software without restriction", "this permission notice shall be included"),
    ),
    Template(
        "mit-0", MIT_GRANT + "." + MIT_WARRANTY, ("to deal in the software without restriction",), ("this permission notice",)
    ),
    Template("isc", ISC_GRANT + ISC_NOTICE + ISC_WARRANTY, ("with or without fee", "this permission notice appear in all copies")),
    Template("0bsd", ISC_GRANT + ISC_WARRANTY, ("with or without fee",), ("this permission notice",)),
    Template(
        "bsd-2-clause",
        BSD_GRANT,
        ("redistribution and use in source and binary forms", "this list of conditions"),
        ("neither the name", "all advertising materials"),
    ),
    Template(
        "bsd-3-clause",
        BSD_GRANT + BSD_NAMES,
        ("redistribution and use in source and binary forms", "neither the name"),
        ("all advertising materials",),
    ),
    Template(
        "bsd-4-clause",
        BSD_GRANT
        + """ 3. All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the organization."""
        + BSD_NAMES.replace("3.", "4."),
        ("redistribution and use in source and binary forms", "all advertising materials mentioning features"),
    ),
    Template(
        "ncsa",
        MIT_GRANT.replace("deal in", "deal with")
        + """, subject to the following conditions: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimers. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimers in the documentation and/or other materials provided with
        the distribution.""",
        ("to deal with the software without restriction", "the following disclaimers"),
    ),
    Template(
        "zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
        purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
        is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software. 3. This notice may not be removed or altered from any source distribution.""",
        ("must not be misrepresented", "altered source versions must be plainly marked"),
    ),
    Template(
        "boost",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software
        is furnished to do so, all subject to the following: The copyright notices in the Software and this entire statement,
        including the above license grant, this restriction and the following disclaimer, must be included in all copies of the
        Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely
        in the form of machine-executable object code generated by a source language processor.""",
        ("to any person or organization obtaining a copy", "generated by a source language processor"),
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
        ("free and unencumbered software released into the public domain",),
    ),
    Template(
        "postgresql",
        """Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and
        without a written agreement is hereby granted, provided that the above copyright notice and this paragraph and the
        following two paragraphs appear in all copies.""",
        ("this paragraph and the following two paragraphs",),
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
        OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        ("apache license version 2 0", "except in compliance with the license"),
    ),
    gnu_template("gpl-1", "program", "GNU General Public License", "1"),
    gnu_template("gpl-2", "program", "GNU General Public License", "2"),
    gnu_template("gpl-3", "program", "GNU General Public License", "3"),
    gnu_template("lgpl-2", "library", "GNU Library General Public License", "2"),
    gnu_template("lgpl-2.1", "library", "GNU Lesser General Public License", "2.1"),
    gnu_template("lgpl-3", "library", "GNU Lesser General Public License", "3"),
    Template(
        "lgpl-3",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU
        General Public License, supplemented by the additional permissions listed below. 0. Additional Definitions. As used
        herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU GPL" refers to version 3
        of the GNU General Public License.""",
        ("supplemented by the additional permissions listed below",),
    ),
    gnu_template("agpl-3", "program", "GNU Affero General Public License", "3"),
    free_document("1.2"),
    free_document("1.3"),
    Template(
        "mpl-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at https://www.mozilla.org/MPL/ Software
        distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied.
        See the License for the specific language governing rights and limitations under the License.""",
        ("mozilla public license version 1 1",),
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        ("mozilla public license v 2 0",),
    ),
    Template(
        "cc0-1.0",
        """Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a commons of
        creative, cultural and scientific works ("Commons") that the public can reliably and without fear of later claims of
        infringement build upon, modify, incorporate in other works, reuse and redistribute as freely as possible in any form
        whatsoever and for any purposes, including without limitation commercial purposes.""",
        ("permanently relinquish those rights to a work",),
    ),
    Template(
        "artistic-1.0",
        """The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright
        Holder maintains some semblance of artistic control over the development of the package, while giving the users of the
        package the right to use and distribute the Package in a more-or-less customary fashion, plus the right to make reasonable
        modifications.""",
        ("some semblance of artistic control",),
    ),
)
