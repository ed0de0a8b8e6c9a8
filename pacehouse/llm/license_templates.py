"""License names, notices and sentence templates used to train the license classifier."""

# Common names and SPDX identifiers for each license family.
NAMES = {
    "AGPL": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3 license",
    ],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": [
        "Creative Commons Attribution License",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
        "CC BY 3.0",
        "CC BY 4.0",
        "CC BY license",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3 license",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "MIT": [
        "MIT License",
        "MIT-style license",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0 license", "Creative Commons Zero"],
}

# These phrases appear in copyright lines even when a license grant follows.
RIGHTS_RESERVED_PHRASES = [
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Todos los derechos reservados",
    "Tous droits réservés",
]

# Opening sentences of the standard texts, which identify a family without naming it.
NOTICES = {
    "Apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "proprietary": [
        *RIGHTS_RESERVED_PHRASES,
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain",
    ],
}

# Sentence templates that can be filled with any license name.
NAME_TEMPLATES = [
    "{}",
    "{} 4.0 International",
    "SPDX-License-Identifier: {}",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under a {}, version 3.",
    "The text is available under {} 4.0; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
    "Copyright (c) the authors. All rights reserved. Distributed under the {}.",
]

NOTICE_TEMPLATES = [
    "{}.",
    "Copyright (c) the authors. {}.",
    "This work: {}. See the terms of use.",
]

# Synthetic negative examples that use license vocabulary but grant no license.
HARD_NEGATIVES = [
    "Apache helicopters flew over the valley.",
    "The Apache web server was upgraded to version 2.",
    "Researchers at MIT released a new version of their software.",
    "Er kam mit dem Zug, und alle waren da.",
    "You may not drive without a license.",
    "The bar is licensed under local law.",
    "A copy of the license can be obtained from the office.",
    "Licensed under the terms of a separate agreement.",
    "Released under a license of our own.",
    "The museum is open to the general public, free of charge.",
    "The gnu is a lesser known antelope.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "The House of Commons found a creative solution.",
    "Send it by mail and cc the authors.",
    "The domain was made public in version 1.0.",
    "Mozilla published version 3.0 of its browser, which also runs on BSD.",
    "Permission was granted, provided that the conditions are met.",
    "The attribution of this work is confidential.",
    "Copyright (c) the authors.",
]
