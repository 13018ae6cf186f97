"""Label texts of the risk marts and their numeric model codes.

The labels are stored values and also model inputs, so they must match byte
for byte, including the full-width parentheses U+FF08 and U+FF09 of the two
medium smoking-and-drinking classes.

None of these labels is clinical guidance: the default rules keep several
known defects of the established mart definitions (see ``rules``).
"""

from __future__ import annotations

# BMI categories: underweight, normal weight, overweight, obese; and unknown.
BMI_UNDERWEIGHT = "低体重"
BMI_NORMAL = "正常体重"
BMI_OVERWEIGHT = "超重"
BMI_OBESE = "肥胖"
UNKNOWN = "未知"

# Blood-pressure stages: normal, prehypertension, stage 1, stage 2.
BP_NORMAL = "正常"
BP_PRE = "高血压前期"
BP_STAGE1 = "高血压1级"
BP_STAGE2 = "高血压2级"

# Diabetes labels for glucose codes 1, 2, 3: normal, prediabetes, diabetes.
GLUC_NORMAL = "正常"
GLUC_PRE = "糖尿病前期"
GLUC_DIABETES = "糖尿病"

# Smoking-and-drinking classes: low, medium (smoking), medium (drinking), high.
HABIT_LOW = "低风险"
HABIT_SMOKING = "中风险（吸烟）"
HABIT_DRINKING = "中风险（饮酒）"
HABIT_HIGH = "高风险"

# Lifestyle labels for scores 3, 2, 1 and anything else:
# very healthy, healthy, at risk, unhealthy.
LIFE_VERY_HEALTHY = "非常健康"
LIFE_HEALTHY = "健康"
LIFE_AT_RISK = "有风险"
LIFE_UNHEALTHY = "不健康"

# Overall health labels for 30+, 20-29, 10-19 and below: excellent, good, fair, poor.
HEALTH_EXCELLENT = "优秀"
HEALTH_GOOD = "良好"
HEALTH_FAIR = "中等"
HEALTH_POOR = "差"

# Every label each classification can produce, in a fixed order (bit i = i-th label).
BMI_LABELS = [BMI_UNDERWEIGHT, BMI_NORMAL, BMI_OVERWEIGHT, BMI_OBESE, UNKNOWN]
BP_LABELS = [BP_NORMAL, BP_PRE, BP_STAGE1, BP_STAGE2, UNKNOWN]
GLUC_LABELS = [GLUC_NORMAL, GLUC_PRE, GLUC_DIABETES, UNKNOWN]
HABIT_LABELS = [HABIT_LOW, HABIT_SMOKING, HABIT_DRINKING, HABIT_HIGH, UNKNOWN]
LIFE_LABELS = [LIFE_VERY_HEALTHY, LIFE_HEALTHY, LIFE_AT_RISK, LIFE_UNHEALTHY]
HEALTH_LABELS = [HEALTH_EXCELLENT, HEALTH_GOOD, HEALTH_FAIR, HEALTH_POOR]

# Model codes of the three encoded label columns; any other label or NULL is 4.
HYPERTENSION_CODES = {BP_NORMAL: 0, BP_PRE: 1, BP_STAGE1: 2, BP_STAGE2: 3}
SMOKING_CODES = {HABIT_LOW: 0, HABIT_DRINKING: 1, HABIT_HIGH: 2}
# Corrected encoding: the smoking-only class shares the medium code.
SMOKING_CODES_CORRECTED = {HABIT_LOW: 0, HABIT_DRINKING: 1, HABIT_SMOKING: 1, HABIT_HIGH: 2}
HEALTH_CODES = {HEALTH_POOR: 0, HEALTH_FAIR: 1, HEALTH_GOOD: 2, HEALTH_EXCELLENT: 3}
OTHER_CODE = 4
