"""The age-period-cohort model of delinquency.

The delinquency rate of a vintage in a month is the product of three effects: the *age* of its loans, the
calendar *period*, which represents market conditions, and the *cohort*, which represents underwriting
quality. Since age = period - cohort, their linear trends are not separately identifiable. Following
Holford (Biometrics 39, 1983), the linear trend is extracted as the *drift* and assigned by convention.

``cells`` prepares the input, ``model`` fits it, ``effects`` extracts the estimates and ``diagnostics`` applies them.
"""
