"""Built-in text templates for detecting common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}
# Format strings for short notices that refer to a license by name.
NOTICE_PHRASES = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} as published by the Free Software Foundation, either version {1} of the License, "
    "or (at your option) any later version."
)
_GNU_NOTICE = _GNU_HEADER + (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
    "See the GNU {0} for more details. You should have received a copy of the GNU {0} along with "
    "this program. If not, {2}."
)
# Both endings occur with every version, so the ending must not determine which version matches.
_GNU_ENDINGS = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA",
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed."
)
# The standard header or grant text of each license, as published by its steward.
LICENSE_TEXTS = {
    **{spdx: _GNU_HEADER.format(*variant) for spdx, variant in _GNU_LICENSES.items()},
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    templates = list(LICENSE_TEXTS.items())
    for spdx, variant in _GNU_LICENSES.items():
        for ending in _GNU_ENDINGS:
            notice = _GNU_NOTICE.format(*variant, ending)
            templates += [(spdx, notice), (spdx, notice.replace("program", "library"))]
    for spdx, names in LICENSE_NAMES.items():
        templates.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        templates += [
            (spdx, phrase.format(name)) for name in names for phrase in NOTICE_PHRASES
        ]
    tsv = lit("\n".join("\t".join(template) for template in templates))
    lines_df = spark.range(1, numPartitions=1).select(
        explode(split(tsv, "\n")).alias("line")
    )
    fields = split("line", "\t")
    return lines_df.select(fields[0].alias("license"), fields[1].alias("text"))
