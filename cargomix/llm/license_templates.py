"""Reference texts for detecting common licenses, labeled by SPDX identifier.

Each license has its common one-line notices, plus its standard header or the start of its text.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""


def _build_notice_templates(spdx_id: str, *names: str) -> list[tuple[str, str]]:
    formats = (
        "Licensed under {}.",
        "Released under {}.",
        "This work is licensed under {}.",
    )
    texts = [fmt.format(name) for name in names for fmt in formats]
    return [(spdx_id, text) for text in (f"SPDX-License-Identifier: {spdx_id}", *texts)]


def _build_gnu_templates(
    spdx_id: str, name: str, version: str, date: str
) -> list[tuple[str, str]]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
    return [
        *_build_notice_templates(spdx_id, f"the {name}, version {version}"),
        (spdx_id, header),
        (spdx_id, f"{name} Version {version}, {date}"),
    ]


def _build_creative_commons_templates(terms: str, title: str) -> list[tuple[str, str]]:
    long_name = f"a Creative Commons {title} 4.0 International License"
    return _build_notice_templates(f"CC-{terms}-4.0", f"CC {terms} 4.0", long_name)


TEMPLATES = (
    *_build_notice_templates("MIT", "the MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    *_build_notice_templates("ISC", "the ISC License"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    *_build_notice_templates("BSD-2-Clause", "the BSD 2-Clause License"),
    (
        "BSD-2-Clause",
        f"{_BSD_CONDITIONS} This software is provided by the copyright holders",
    ),
    *_build_notice_templates("BSD-3-Clause", "the BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    *_build_notice_templates("Apache-2.0", "the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License.""",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *_build_notice_templates("MPL-2.0", "the Mozilla Public License, version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    *_build_gnu_templates(
        "LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    *_build_gnu_templates(
        "LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    *_build_gnu_templates(
        "AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"
    ),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_notice_templates("CC0-1.0", "CC0 1.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
