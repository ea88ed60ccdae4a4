"""Code lists, limits and term-harmonisation rules of the clinical pipeline.

These values define the results and are kept exactly as the study exports
expect them: spelling, case and trailing spaces are significant, and rule
order matters (first match per stage wins). ``=`` marks an exact match and
``~`` a case-sensitive, unanchored regular expression.
"""

from __future__ import annotations

from wardline.functions.rules import rules

# Inclusive plausibility limits of admission vital signs, by test code.
VITAL_LIMITS = {
    "OXYSAT": (1, 100), "TEMP": (30, 44), "RESP": (0, 60),
    "BMI": (0, 100), "MUARMCIR": (0, 100),
    "HEIGHT": (0, 250), "HR": (0, 250), "MAP": (0, 250), "PULSE": (0, 250), "SYSBP": (0, 250),
    "DIABP": (0, 300), "WEIGHT": (0, 300),
}
# Categories of admission vital-sign records.
VITAL_CATEGORIES = ("SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION", "SIGNS AND SYMPTOMS AT ADMISSION")
# Oxygen-saturation variables that feed the combined vs_oxysat value.
OXYSAT_COMBINED_SOURCES = ("vs_oxysat_oxygen_therapy", "vs_oxysat_room_air", "vs_oxysat_unknown")

# Admission laboratory tests and their inclusive limits (after rescaling).
LAB_TESTS = ("ALT", "AST", "BILI", "APTT", "CRP", "PT", "UREAN", "NEUT", "LYM", "WBC")
LAB_LIMITS = {
    "ALT": (0, 2000), "AST": (0, 2000), "BILI": (0, 2000), "APTT": (0, 2000),
    "CRP": (0, 500), "PT": (0, 105), "UREAN": (0, 100),
    "NEUT": (0, 100), "LYM": (0, 100), "WBC": (0, 100),
}
# Cell counts reported per microlitre: values above 100 are divided by 1000.
LAB_RESCALED = ("NEUT", "LYM", "WBC")
LAB_ADMISSION = "LABORATORY RESULTS ON ADMISSION"
# Studies whose day-1 laboratory records count as admission records.
LAB_DAY1_STUDIES = ("CVCCPUK", "CVMEWUS", "CORE", "CVTDWXD", "CVTTYLU", "CVZXZMV", "CVKBQEI",
                    "CVVECMO", "CVBCFGF")

# Symptom and comorbidity categories kept for harmonisation.
SA_MEDICAL_HISTORY = "MEDICAL HISTORY"
SA_ADMISSION = "SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION"
SA_CLINICAL_DIAGNOSIS = "CLINICALLY-DIAGNOSED COVID-19"
SA_ACUTE_ILLNESS = "SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS"
SA_CATEGORIES = (SA_MEDICAL_HISTORY, SA_ADMISSION, SA_CLINICAL_DIAGNOSIS, SA_ACUTE_ILLNESS)

# Study whose follow-up cohort is handled apart, and the follow-up encounter term.
FOLLOWUP_STUDY = "CVZXZMV"
FOLLOWUP_TERM = "Hospitalization with COVID-19 or Diagnosed with COVID19 during a hospital stay"
ICU_CODE = "INTENSIVE CARE UNIT"

# Treatments that count as oxygen or ventilatory support.
OXYGEN_GROUP = ("extracorporeal", "respiratory_support", "high_flow_nasal_cannula",
                "invasive_ventilation", "mask_oxygen_therapy", "nasal_oxygen_therapy",
                "oxygen_therapy", "non_invasive_ventilation")
# Treatments left out of the treat_* and icu_treat_* matrices.
TREATMENT_EXCLUDED = ("extracorporeal", "inhaled_nitric_oxide", "oxygen_therapy",
                      "prone_position_ventilation", "prone_ventilation", "respiratory_support",
                      "tracheostomy", "prone_positioning", "covid_19_vaccination",
                      "supplemental_oxygen_fio2")

# Minimum answer counts for a term to get its own column.
COMORBIDITY_MINIMUM = 100
SYMPTOM_MINIMUM = 100
TREATMENT_MINIMUM = 10

# Data pull date of the snapshot and the embargo period in days.
DATA_PULL_DATE = "2023-01-10"
EMBARGO_DAYS = 14

# Outcome harmonisation; the input is the lower-cased disposition term.
OUTCOME_STAGES = [
    rules("transferred", "=palliative")
    + rules("ongoing care", "=transferred to another unit")
    + rules("discharge", "=Ongoing health care needs NOT related to COVID episode")
    + rules(None, "="),
    rules("ongoing care", "~hospitalis", "~hospitaliz", "~ongoing", "=in hospital")
    + rules("death", "~death", "=died", "=deceased", "=died (non-covid)")
    + rules("discharge", "=alive", "~discharge")
    + rules("transferred", "~transfer", "=long term care facility", "=quarantine center")
    + rules("unknown outcome", "=missing in database", "=unknown", "=not recorded"),
]

# Symptom and comorbidity harmonisation, ten stages; input is the upper-cased
# verbatim term or the coded term.
CLINICAL_TERM_STAGES = [
    rules("CHRONIC CARDIAC DISEASE", "~CARDIAC ARRHYTHMIA", "~CARDIAC DISEASE",
          "~CHORNIC CARDIAC DISEASE", "~CHRONIC HEART DISEASE", "~CONGENITAL CA",
          "~CONGENTIAL CARDIOPATHY", "=CORONARY DISEASE", "=HEART FAILURE", "=OROVALVA DISEASE",
          "=RHEUMATIC HEART DISEASE", "=VALVULAR HEART DISEASE", "=CONGESTIVE HEART FAILURE",
          "=CORONARY ARTERY DISEASE"),
    rules("CHRONIC KIDNEY DISEASE", "=CHRONIC DIALYSIS")
    + rules("PSYCHIATRIC CONDITION", "~DEPRESSION", "~PSYCHOSIS")
    + rules("CHRONIC METABOLIC DISORDER", "~DYSLIPIDEMIA")
    + rules("CHRONIC ENDOCRINE DISORDER NON DIABITES", "~HYPOTHYROIDISM")
    + rules("LIVER DISEASE", "~HEPATITIS")
    + rules("MALNUTRITION", "~MARASUMAS", "=SAM UNDEFINED", "=MIXED MARASMIC-KWASH")
    + rules("OBESITY", "=OSA/ HOME CPAP/BI-PAP USE")
    + rules("OTHER COMORBIDITIES", "=PAOD", "=PEPTIC ULCER DISEASE EXCLUDING BLEEDING")
    + rules("CHRONIC NEUROLOGICAL DISORDER", "=PARALYSIS", "=STROKE OR OTHER NEUROLOGICAL DISORDERS")
    + rules("CHRONIC CARDIAC DISEASE", "=PULMONARY CIRCULATION DISORDER", "~ARRHYTHMIA"),
    rules("SUBSTANCE MISUSE", "=SUBSTANCE USE DISORDER")
    + rules("THROMBOLIC DISORDERS", "=VENOUS THROMBOEMBOLISM- DVT/PE")
    + rules("RIGOR OR SWEATING", "=CHILLS/RIGORS", "=NIGHT SWEAT")
    + rules("RUNNY NOSE", "=CONGESTION/RHINORRHEA")
    + rules("UPPER RESPIRATORY TRACT SYMPTOMS", "=CONJUNCTIVAL CONGESTION", "=SNEEZING")
    + rules("ALTERED CONSCIOUSNESS CONFUSION", "=DELIRIUM / ENCEPHALOPATHY")
    + rules("OTHER SIGNS AND SYMPTOMS", "=DIZZINESS/LIGHTHEADEDNESS",
            "=GASTROGASTROINTESTINAL HEMORRHAGE"),
    rules("TUBERCULOSIS", "~TUBERCULOSIS")
    + rules("MALIGNANT NEOPLASM", "~MALIGNANCY", "~SPECIFIC CANCERS", "~SOLID TUMOR",
            "~METASTATIC CANCER")
    + rules("SORE THROAT", "=SORE THROAT/THROAT PAIN")
    + rules("CHRONIC HEMATOLOGIC DISEASE", "=COAGULOPATHY", "=DYSLIPIDEMIA/HYPERLIPIDEMIA",
            "=IRON DEFICIENCY ANEMIA", "=BLOOD LOSS ANEMIA", "=CHRONIC HEMATOLOGICAL DISEASE")
    + rules("LIVER DISEASE", "=CHRONIC LIVER DISEASE", "~ACUTE LIVER")
    + rules("CHRONIC KIDNEY DISEASE", "~CHRONIC RENAL FAILURE")
    + rules("CHRONIC PULMONARY DISEASE", "~CHRONIC LUNG DISEASE", "~CHROMIC PULMONARY DISEASE"),
    rules("rheumatologic disorder", "~RHEMATOLOGICAL DISORDER")
    + rules("CHRONIC NEUROLOGICAL DISORDER", "~CHRONIC NEUROLOGICAL")
    + rules("SMOKING", "~CURRENT SMOK")
    + rules("DIABETES", "~DIABETES")
    + rules("HISTORY OF PERIPHERAL OR CARDIAC REVASCULARIZATION",
            "=HISTORY OF PERIPHERAL OR CARDIAC REVASCULARIZATION")
    + rules("SMOKING", "=HISTORY OF SMOKING", "~SMOKING")
    + rules("AIDS/HIV", "~HIV")
    + rules("LIVER DISEASE", "~LIVER DISEASE")
    + rules("OTHER COMORBIDITIES", "~OTHER RELEVANT RISK", "=OTHER RISK FACTOR")
    + rules("RHEUMATOLOGIC DISORDER", "~RHEUMATOLOGICAL DISORD")
    + rules("SMOKING", "=SMOKER", "=SMOKER - CURRENT")
    + rules("SMOKING - FORMER", "=SMOKER - FORMER")
    + rules("ANOREXIA", "=FEEDING INTOLERANCE (PAEDIATRICS)",
            "=REFUSING TO EAT OR DRINK/HISTORY OF POOR ORAL INTAKE", "~ANOREXIA",
            "=ANOREXIA - LOSS OF APPETITE")
    + rules("CHEST PAIN", "=CHEST PAIN/TIGHTNESS")
    + rules("LYMPHADENOPATHY", "=SWOLLEN NECK GLANDS/LYMPHADENOPATHY"),
    rules("COUGH", "~COUGH", "~COUTH", "=HEMOPTYSIS")
    + rules("DIARRHOEA", "=DIARRHEA")
    + rules("CONJUNCTIVITIS", "=CONJUNCTIVAL CONGESTION ")
    + rules("HISTORY OF FEVER", "~FEVER")
    + rules("SEIZURES", "=SEIZURE")
    + rules("TRANSPLANTATION", "~TRANSPLANT"),
    rules("LOST/ALTERED SENSE OF SMELL", "~ANOSMIA")
    + rules("LOST/ALTERED SENSE OF TASTE", "~AGEUSIA")
    + rules("LOST/ALTERED SENSE OF SMELL", "=LOSS OF SMELL (ANOSMIA)")
    + rules("LOST/ALTERED SENSE OF TASTE", "=LOSS OF TASTE (AGEUSIA)")
    + rules("LOST/ALTERED SENSE OF SMELL", "=LOST OF SMELL")
    + rules("LOST/ALTERED SENSE OF TASTE", "=LOST/ALTERED SENSE OF TASTE")
    + rules("LOST/ALTERED SENSE OF SMELL", "=LOST/ALTERED SENSE OF SMELL",
            "=DISTURBANCE OR LOSS OF SMELL (ANOSMIA)")
    + rules("LOST/ALTERED SENSE OF TASTE", "=DISTURBANCE OR LOSS OF TASTE (AGEUSIA)")
    + rules("LOST/ALTERED SENSE OF SMELL", "=ANOSMIA (LOSS OF SMELL OR TASTE)")
    + rules("LOST/ALTERED SENSE OF TASTE", "=AGEUSIA (LOSS OF TASTE)")
    + rules("LOST/ALTERED SENSE OF SMELL", "=LOSS OF SMELL (ANOSMIA)")
    + rules("LOST/ALTERED SENSE OF TASTE", "=LOSS OF TASTE (AGEUSIA)")
    + rules("LOST/ALTERED SENSE OF SMELL", "=LOSS OR DISTURBED SMELL")
    + rules("LOST/ALTERED SENSE OF TASTE", "=LOSS OR DISTURBED TASTE")
    + rules("VOMITING/NAUSEA", "=NAUSEA/VOMITING")
    + rules("MUSCLE ACHES/JOINT PAIN", "~MYALGIA OR FATIGUE", "~JOINT PAIN", "~MUSCLE ACHES")
    + rules("OTHER SIGNS AND SYMPTOMS", "~OTHER SIGN OR SYMPTOM")
    + rules("SHORTNESS OF BREATH", "=LOWER CHEST WALL INDRAWING")
    + rules("SEVERE DEHYDRATION", "~DEHYDRATION")
    + rules("SKIN RASH", "~RASH")
    + rules("EAR PAIN", "=EARPAIN"),
    rules("MALIGNANT NEOPLASM", "=ADENOCARCINOMA", "=ADENO-CARCINOMA", "=ADENO CA",
          "=ADENOCARCINOME", "=ALL", "=AML", "=ASTROCYTOMA", "=BCC", "=BLASTOMA", "=CA",
          "=CANCER", "=CARCINOMA", "=CARCINOID", "=CHOLANGIOCARCINOMA", "=CLL", "=CML",
          "=DLBCL", "=EPENDYOMA", "=EWING"),
    rules("MALIGNANT NEOPLASM", "=GASTROINTESTINAL STROMAL TUMOUR", "=GMB [NOT ANTI-GBM]",
          "=GLIOBLASTOMA", "=GIST", "=HCC", "=HODGKIN", "=KAPOSI", "=LEUKAEMIA", "=LEUKEMIA",
          "=LYMPHOMA", "=MALIGNANCY", "=MALIGNANT", "=MDS", "=MELANOMA", "=MESOTHELIOMA",
          "=MET", "=METASTASES", "=METASTATIC", "=METS", "=MYCOSIS FUNGOIDES",
          "=MYELODYSPLASIA", "=MYELODYSPLASTIC SYNDROME", "=MYELOMA"),
    rules("MALIGNANT NEOPLASM", "=NHL", "=NEUROBLASTOMA", "=NEUROENDOCRINE CANCER",
          "=NEUROENDOCRINE NEOPLASM", "=NEUROENDOCRINE TUMOUR", "=NON-HODGKIN",
          "=RETINOBLASTOMA", "=SARCOMA", "=SCC", "=SEZARY", "=TCC", "=WILMS", "=CANER",
          "=CACNER", "=CANVER", "=CNACRE", "=leukemia", "=leukaemia"),
]

# Treatment category overrides, matched exactly on the category (incat).
TREATMENT_CATEGORY_RULES = [
    rules("EXTRACORPOREAL", "=EXTRACORPOREAL")
    + rules("INVASIVE VENTILATION", "=INVASIVE VENTILATION")
    + rules("NON-INVASIVE VENTILATION ", "=NON-INVASIVE VENTILATION ")
    + rules("OTHER INTERVENTIONS", "=OTHER INTEVENTIONS")
    + rules("ANTIBIOTIC AGENTS", "=ANTIBIOTIC AGENTS")
    + rules("ANTIFUNGAL AGENTS", "=ANTIFUNGAL AGENTS")
    + rules("ANTIVIRAL AGENTS", "=ANTIVIRAL AGENTS")
    + rules("CORTICOSTEROIDS", "=CORTICOSTEROIDS")
    + rules("ANTIMALARIAL AGENTS", "=ANTIMALARIAL AGENTS")
    + rules("NON-STEROIDAL ANTI-INFLAMMATORY (NSAIDS)", "=NSAIDS"),
]

# Treatment harmonisation, eleven stages.
TREATMENT_STAGES = [
    rules("EXTRACORPOREAL", "~ECMO", "=EXTRA CORPOREAL LIFE SUPPORT", "=EXTRACORPOREAL SUPPORT")
    + rules("RENAL REPLACEMENT THERAPIES", "=CONTINUOUS RENAL REPLACEMENT THERAPIES (CRRT)",
            "~RENAL REPLACEMENT THERAPY", "~DIALYSIS", "~HEMOFILTRATION", "=ERP CVVH"),
    rules("INVASIVE VENTILATION", "=INVASIVE MECHANICAL LUNG VENTILATION",
          "=INVASIVE MECHANICAL VENTILATION", "=MECHANICAL VENTILATION", "=RE-INTUBATION",
          "=INVASIVE VENTILATION", "~APRV", "=INTUBATION AND MECHANICAL VENTILATION",
          "=MECHANICAL SUPPORT", "~EXTUBATION", "=VENTILATED"),
    rules("NON-INVASIVE VENTILATION", "~CPAP", "~BIPAP",
          "~NON-INVASIVE MECHANICAL VENTILATION (BIPAP, CPAP, OCNAF (OPTIFLOW) ...)",
          "~NON-INVASIVE VENTILATION", "=NON-INVASIVE MECHANICAL VENTILATION",
          "=NON-INVASIVE POSITIVE PRESSURE VENTILATION", "=NON-INVASIVE RESPIRATORY SUPPORT"),
    rules("OTHER INTERVENTIONS", "~OTHER INTERVENTION", "~CHEMOTHERAPY",
          "~ANTI-DIABETIC MEDICATIONS", "~BRONCHOSCOPY", "~PROTON PUMP INHIBITORS", "~STATINS",
          "~MORPHINE", "~HALOPERIDOL", "~OLANZAPINE", "=OTHER TARGETED COVID-19 MEDICATIONS",
          "=OTHER TREATMENTS FOR COVID19")
    + rules("NON-STEROIDAL ANTI-INFLAMMATORY", "~NON-STEROIDAL", "~NON STEROIDAL"),
    rules("TOTAL PARENTERAL NUTRITION", "~SURGICAL FEEDING TUBE")
    + rules("MASK OXYGEN THERAPY", "=FACE MASK")
    + rules("NASAL OXYGEN THERAPY", "=NASAL CANNULA")
    + rules("HIGH-FLOW NASAL CANULA OXYGEN THERAPY", "=OXYGEN THERAPY WITH HIGH FLOW NASAL CANULA",
            "=HIGH-FLOW NASAL CANNULA OXYGEN THERAPY", "=HUMIDIFIED HIGH FLOW NASAL CANNULA (HHFNC)",
            "=HIGH-FLOW NASAL OXYGEN", "=AIRVO (HIGH FLOW NASAL CANULA)")
    + rules("PRONE POSITIONING", "~PRONACI", "=PRONE POSITIONING")
    + rules("TRACHEOSTOMY", "~TRACHEOSTOMY")
    + rules("INHALED NITRIC OXIDE", "~NITRIC OXIDE", "~NITROUS OXIDE")
    + rules("RESPIRATORY SUPPORT", "=RESPIRATORY SUPPORT")
    + rules("CORTICOSTEROIDS", "=CORTICOSTEROID", "=DEXAMETHASONE", "=BETAMETHASONE",
            "~PREDNISOLONE", "=ORAL STEROIDS", "=STEROIDS", "~HYDROCORTISONE")
    + rules("BLOOD TRANSFUSION OR BLOOD PRODUCT", "~BLOOD TRANSFUSION OR BLOOD PRODUCT"),
    rules("ANTIVIRAL AGENTS", "~ANTIVIRAL", "~ARV", "~ANTIRETROVIRAL", "~RIBAVIRIN",
          "~LOPINAVIR AND RITONAVIR", "~LOPINAVIR", "~OSELTAMIVIR", "~REMDESIVIR",
          "~NEURAMINIDASE INHIBITORS", "~ZANAMIVIR", "~RIBAVARIN"),
    rules("ANTIBIOTIC AGENTS", "~FLUCLOXACILLIN", "~ANTIBIOTIC", "~AMIKACIN", "~AMOX",
          "~AUGUMENTIN", "~AZITHROMYCIN", "~AZITHRYOMYCIN", "~BENZY"),
    rules("ANTIBIOTIC AGENTS", "~AZITHRYOMYCIN", "~CEFTR", "~CEFR", "~DOXYCYCLINE",
          "~CHLORAMPHENICOL", "~CIPROFLOXACIN", "~GENTAMICIN", "~MEROPENEM", "~METRONIDAZOLE"),
    rules("ANTIMALARIAL AGENTS", "~ANTIMALARIAL", "~CHLOROQUINE")
    + rules("ANTIFUNGAL AGENTS", "~ANTIFUNGAL")
    + rules("NASO/ NASOGASTRIC ORAL/OROGASTRIC FLUIDS", "~OROGASTRIC",
            "~NGT OR OGT REQUIRED FOR NUTRITION")
    + rules("INOTROPES / VASOPRESSORS", "~DOBUTAMINE", "~DOPAMINE", "~MILRINONE",
            "~LEVOSIMENDAN", "~EPINEPHRINE", "~NOREPINEPRINE", "~INOTROPES", "~VASOPRESS",
            "~NORADRENALINE", "~ADRENALINE", "~BETA BLOCKER"),
    rules("IMMUNOGLOBULI", "~IMMUNOGLOBULI")
    + rules("CONVALESCENT PLASMA", "=CONVALESCENT PLASMA")
    + rules("IMMUNOSUPPRESSANTS", "~IMMUNOSUPPRES", "~IMMUNOSTIMULANTS", "~IMMUNOTHERAPY",
            "=IL6 INHIBITOR", "=TOCILIZUMAB")
    + rules("IMMUNOSTIMULANTS", "~INTERFERON")
    + rules("THERAPEUTIC ANTICOAGULANT", "~HEPARIN", "~NOXAPARIN", "=ENOXAPARIN"),
    rules("DIURETICS", "~SPIRONOLACTONE", "~DIURETIC")
    + rules("Cardiopulmonary resuscitation", "=CPR")
    + rules("EXPERIMENTAL AGENTS", "~EXPERIMENTAL AGENT", "~SARILUMAB")
    + rules("INTRAVENOUS FLUIDS", "~IV FLUID", "~I.V. SOLUTIONS")
    + rules("AGENTS ACTING ON THE RENIN-ANGIOTENSIN SYSTEM", "~ANGIOTENSIN", "~ACE")
    + rules("ANTIINFLAMMATORY", "~ANTIINFLAMMATORY"),
]
