"""Default parameters of the packaged jobs.

Jobs that act for a reader, a runner or a namespace take these values when
called with a data folder only. They name the sample governance setup the
jobs are demonstrated on: one catalog per environment holding the quiz
schema, a regional analyst with PII access, a regional reader without it
and the service principal that runs the scheduled batch.
"""

CATALOG = "assess_dev"
SCHEMA = "quizdata"

# Regional analyst with PII access in two regions (Central, South).
READER = "iseth.yorvek.38@example.org"
# Reader of one region without PII access: emails are masked for them.
MASKED_READER = "raseth.elmar.7@example.net"
# Principal that runs the scheduled batch, and the region it is narrowed to.
RUNNER = "drill.runner@example.org"
RUNNER_REGION = "East"

DEPARTMENT = "Engineering"
MASK_LEVEL = "partial"

QUIZ_SIZE = 10
QUIZ_SEED = 7

MIN_ATTEMPTS = 3
BELOW_THRESHOLD = 50

AUDIT_ACTION = "getTable"
AUDIT_PATTERN = "%dim_user%"

# Save time stamped on live answers written by the packaged quiz jobs.
SAVE_TIME = "2027-01-01 00:00:00"
SAVE_WRITER = "quiz-app"
