"""The names and standard notices of widely used licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Occurrences of ``base`` phrases are also counted."""

    label: str
    text: str
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
)

# Other license names, abbreviations and SPDX tags.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Standard license grant clauses, as published by each license's steward.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted""",
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
